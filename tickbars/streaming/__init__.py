"""Structured Streaming jobs. Each runs continuously, or processes the available data and stops."""
