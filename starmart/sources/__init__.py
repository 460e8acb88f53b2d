"""Reading, checking and landing source extracts; writing and publishing tables."""
