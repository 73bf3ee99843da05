"""Structured Streaming jobs: the medallion refresh, versioned gold tables,
watermarked windows and per-batch metrics."""
