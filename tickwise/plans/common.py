"""Inputs shared by the jobs: decoded trades, bars and candle messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.bars import time_bars
from tickwise.session import read_table, use_utc
from tickwise.sources.topics import decode_candles, decode_trades, with_event_time


def trade_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every trade-topic message decoded (epoch-ms ``timestamp``)."""
    use_utc(spark)
    return decode_trades(read_table(spark, root, "trade_envelopes"))


def timed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trades with ``timestamp`` as an event-time timestamp."""
    return with_event_time(trade_messages(spark, root))


def bars(spark: SparkSession, root: str, duration: str = "4 hours", slide: str | None = None) -> DataFrame:
    """Per-symbol bars of the trade topic (symbol exactly as decoded)."""
    return time_bars(timed_trades(spark, root), duration, slide)


def candle_messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return decode_candles(read_table(spark, root, "candle_envelopes"))
