"""Structured Streaming jobs that keep lake tables, scores and counts current as posts land."""
