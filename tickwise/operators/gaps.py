"""Gaps in time series: missing bars, missing candles and feed outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.schemas import INTERVAL_MS


def bar_gaps(bars: DataFrame, bar_seconds: int = 60, key: str = "symbol") -> DataFrame:
    """One row per pair of consecutive bars (per key, in start order) more than one bar
    apart: gap_start = earlier bar's end, gap_end = later bar's start, missing_bars =
    whole bars between them."""
    w = Window.partitionBy(key).orderBy("window_start")
    prev_end = F.lag("window_end").over(w)
    prev_start = F.lag("window_start").over(w)
    g = bars.select(key, "window_start", prev_start.alias("_ps"), prev_end.alias("gap_start"))
    span = F.unix_micros("window_start") - F.unix_micros("_ps")
    missing = F.floor((F.unix_micros("window_start") - F.unix_micros("gap_start")) / F.lit(bar_seconds * 1_000_000))
    return g.where(span > F.lit(bar_seconds * 1_000_000)).select(
        key, "gap_start", F.col("window_start").alias("gap_end"), missing.cast("bigint").alias("missing_bars"))


def interval_length_ms(interval) -> "F.Column":
    """Length in ms of a candle interval tag ('1h', '4h', '1d', ...); null if unknown."""
    mapping = F.create_map(*[x for k, v in INTERVAL_MS.items() for x in (F.lit(k), F.lit(v))])
    return mapping[interval]


def candle_gaps(candles: DataFrame, intervals=("1h", "4h", "1d")) -> DataFrame:
    """Missing candles per (symbol, interval): consecutive open times more than one
    interval apart, with the number of whole candles missing between them."""
    c = candles.where(F.col("interval").isin(*intervals)).withColumn("_len", interval_length_ms(F.col("interval")))
    w = Window.partitionBy("symbol", "interval").orderBy("open_time")
    g = c.select("symbol", "interval", "_len", F.lag("open_time").over(w).alias("gap_from"), F.col("open_time").alias("gap_to"))
    diff = F.col("gap_to") - F.col("gap_from")
    return g.where(diff > F.col("_len")).select(
        "symbol", "interval", "gap_from", "gap_to", (F.floor(diff / F.col("_len")) - 1).cast("bigint").alias("missing"))


def session_coverage(frames: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Per connection: first/last frame time, frame count and the silence until the next
    connection starts (ms; null for the last, negative when connections overlap).

    Connections are ordered by (first_frame, session_id) in two levels: within buckets
    of ``bucket_seconds`` of first-frame time, and across buckets through a table holding
    each bucket's first connection. Only that small table is ordered globally.
    """
    s = frames.groupBy("session_id").agg(
        F.min("received_at").alias("first_frame"),
        F.max("received_at").alias("last_frame"),
        F.count(F.lit(1)).alias("frames"),
    ).withColumn("_b", F.floor(F.unix_micros("first_frame") / F.lit(bucket_seconds * 1_000_000)))
    within = Window.partitionBy("_b").orderBy("first_frame", "session_id")
    s = s.withColumn("_next", F.lead("first_frame").over(within))
    heads = s.groupBy("_b").agg(F.min(F.struct("first_frame", "session_id")).alias("_h"))
    heads = heads.select("_b", F.lead("_h.first_frame").over(Window.orderBy("_b")).alias("_next_head"))
    s = s.join(heads, "_b").withColumn("_next", F.coalesce("_next", "_next_head"))
    gap = F.floor((F.unix_micros("_next") - F.unix_micros("last_frame")) / F.lit(1000)).cast("bigint")
    return s.select("session_id", "first_frame", "last_frame", "frames", gap.alias("gap_after_ms"))
