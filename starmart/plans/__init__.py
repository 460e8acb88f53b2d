"""The wholesale sales mart: staging, dimensions, facts, reports, checks and loads."""
