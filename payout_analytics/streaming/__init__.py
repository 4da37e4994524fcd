"""Structured Streaming jobs that keep rollups current while findings rows arrive."""
