"""Structured Streaming jobs that keep weekly counts and the report current."""
