"""tickwise: market time series on Spark.

Raw trade and candle messages are decoded, cleaned and aggregated into event-time
bars and exchange-style candles; per-symbol technical indicators, calendar fields
and forward labels are added as composable DataFrame -> DataFrame functions. The
same definitions run on batch tables and on Structured Streaming.
"""

__all__ = ["session", "schemas"]
