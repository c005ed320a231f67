"""Structured Streaming jobs that resume from their workspace with exactly-once semantics."""
