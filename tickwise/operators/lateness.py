"""How far behind the stream's progress each trade message arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import shared_dir


def with_progress(decoded: DataFrame, *more: str, bucket_ms: int = 60_000) -> DataFrame:
    """Messages with a symbol and a trade time, each with ``seen``: the largest trade time of all earlier ones.

    Earlier is by topic order (message time, partition, offset); the first message has a null.
    The columns ``more`` are kept too. The running maximum is a two-level scan, so no single
    task sees the whole topic: messages are cut into buckets of ``bucket_ms`` of message
    time; each bucket's maximum is scanned over the (small) per-bucket table, and
    rows scan only within their bucket.
    """
    m = decoded.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull()).select(
        "symbol", "timestamp", "message_time", "partition", "offset", *more)
    m = m.withColumn("_b", F.floor(F.unix_micros("message_time") / F.lit(bucket_ms * 1000)))
    # Both scans below need the same compact rows; a reliable checkpoint in the shared
    # folder decodes the messages once (and cuts lineage) instead of twice.
    shared_dir(m.sparkSession)
    m = m.checkpoint()
    inside = Window.partitionBy("_b").orderBy("message_time", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, -1)
    per_bucket = m.groupBy("_b").agg(F.max("timestamp").alias("_bmax"))
    prior = per_bucket.select(
        "_b", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"))
    m = m.withColumn("_in", F.max("timestamp").over(inside)).join(prior, "_b")
    return m.withColumn("seen", F.greatest("_in", "_prior")).drop("_b", "_in", "_prior")


def lateness(decoded: DataFrame, delay_ms: int = 600_000, bucket_ms: int = 60_000) -> DataFrame:
    """Per symbol: messages, late_messages and max_behind_ms.

    ``behind`` is the largest trade time among all earlier messages minus this one's,
    floored at 0; a message is late when behind > delay.
    """
    m = with_progress(decoded, bucket_ms=bucket_ms)
    behind = F.greatest(F.coalesce(F.col("seen") - F.col("timestamp"), F.lit(0)), F.lit(0))
    return m.withColumn("_behind", behind).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_behind") > F.lit(delay_ms), 1)).alias("late_messages"),
        F.max("_behind").cast("bigint").alias("max_behind_ms"),
    )


def corrected_bars(decoded: DataFrame, delay_ms: int = 600_000, bar_ms: int = 60_000) -> DataFrame:
    """Bars that closed in the live stream before all their messages had arrived, computed anew.

    A message is missed when its bar's end lies at least ``delay_ms`` behind the largest
    trade time seen before it. Each bar with a missed message gives one row: its price and
    volume over all messages, and as the live stream had them (null if it had none).
    """
    start = F.col("timestamp") - F.pmod("timestamp", F.lit(bar_ms))
    missed = F.coalesce(start + F.lit(bar_ms + delay_ms) <= F.col("seen"), F.lit(False))
    m = with_progress(decoded, "price", "quantity").withColumns({"_start": start, "_missed": missed})
    live = ~F.col("_missed")
    return m.groupBy("symbol", "_start").agg(
        F.avg("price").alias("price"),
        F.sum("quantity").alias("volume"),
        F.avg(F.when(live, F.col("price"))).alias("live_price"),
        F.sum(F.when(live, F.col("quantity"))).alias("live_volume"),
        F.count_if(live).alias("live_messages"),
        F.count_if("_missed").alias("missed_messages"),
    ).where("missed_messages > 0").select(
        "symbol", F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + F.lit(bar_ms)).alias("window_end"),
        "price", "volume", "live_price", "live_volume", "live_messages", "missed_messages")
