"""Market metrics and data-quality reports over stored trades and candles."""
