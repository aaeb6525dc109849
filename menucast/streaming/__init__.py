"""Structured Streaming jobs that keep the incremental reports up to date."""
