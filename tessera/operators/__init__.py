"""DataFrame operators for trades and candles, text statistics and sparse matrices."""
