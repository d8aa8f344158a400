"""DataFrame transformations: decoding, cleaning, candles, serving and ordered scans."""
