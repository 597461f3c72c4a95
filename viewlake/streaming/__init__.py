"""Structured Streaming jobs that incrementally update tables and summaries as records arrive."""
