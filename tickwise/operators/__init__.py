"""DataFrame -> DataFrame operators: bars, candles, indicators, deduplication, gaps."""
