"""Data sources and sinks: feed files, the trade log and the serving tables."""
