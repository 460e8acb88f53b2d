"""Structured Streaming loads and incremental upserts of arriving sales lines."""
