"""Structured Streaming jobs that keep silver tables and marts current as snapshots arrive."""
