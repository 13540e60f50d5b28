"""Structured Streaming jobs that keep totals current as facts arrive."""
