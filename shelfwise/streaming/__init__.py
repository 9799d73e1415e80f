"""Structured Streaming jobs that keep per-key tables current as input lands."""
