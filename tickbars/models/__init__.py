"""Statistical models fitted to the trade and candle history."""
