"""Deduplication of re-sent messages and republished or re-versioned records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.schemas import CANDLE_FIELDS


def earliest_trade_copies(decoded: DataFrame, *more: str) -> DataFrame:
    """One row per (lower-cased symbol, trade_id): the copy first written to the topic
    (message time, then partition, then offset). Copies need not be identical. The columns
    ``more`` are kept too.

    A hash aggregate keyed by (symbol, trade_id): each key holds a handful of copies,
    so even a hot symbol spreads over all reducers.
    """
    m = decoded.withColumn("symbol", F.lower("symbol")).where(
        F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
    keep = F.struct("price", "quantity", "timestamp", "is_buyer_maker", "partition", "offset", *more)
    return (
        m.groupBy("symbol", "trade_id")
        .agg(F.min_by(keep, F.struct("message_time", "partition", "offset")).alias("_k"))
        .select("symbol", "trade_id", "_k.*")
    )


def most_complete_candles(decoded: DataFrame, symbol=None) -> DataFrame:
    """One candle per (symbol, interval, open_time): most trades (null lowest), then the
    latest message, then the highest partition and offset. Keeps partition and offset
    and the message time."""
    m = decoded
    if symbol is not None:
        m = m.withColumn("symbol", symbol)
    m = m.where(F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("open_time").isNotNull())
    rest = [c for c in CANDLE_FIELDS if c not in ("symbol", "interval", "open_time")]
    rank = F.struct(
        F.col("number_of_trades").isNotNull(),
        F.coalesce(F.col("number_of_trades"), F.lit(0)),
        F.col("message_time"),
        F.col("partition"),
        F.col("offset"),
    )
    return (
        m.groupBy("symbol", "interval", "open_time")
        .agg(F.max_by(F.struct(*rest, "partition", "offset", "message_time"), rank).alias("_c"))
        .select("symbol", "interval", "open_time", "_c.*")
        .select(*CANDLE_FIELDS, "partition", "offset", "message_time")
    )


def latest_bar_versions(store: DataFrame) -> DataFrame:
    """The final version of each stored bar (symbol, window_start): highest batch_id.
    Exact repeats collapse; every column is copied, a null price included."""
    cols = ["window_end", "price", "volume", "timestamp", "batch_id", "written_at"]
    return (
        store.groupBy("symbol", "window_start")
        .agg(F.max_by(F.struct(*cols), F.struct("batch_id", "written_at")).alias("_b"))
        .select("symbol", "window_start", "_b.*")
    )
