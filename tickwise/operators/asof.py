"""As-of join of trades and candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_candle(trades: DataFrame, candles: DataFrame, interval_ms: int = 14_400_000) -> DataFrame:
    """Each trade with ``candle``, the last candle of its symbol that had closed by then (null if none).

    Time is cut into stretches of one interval. Each stretch gets the candles that close in
    it and the last one from before, over a table of one row per symbol and stretch. Trades
    then join by symbol and stretch, so a busy symbol spreads over many keys.
    """
    length = F.lit(interval_ms)
    closed = F.col("open_time") + length
    candle = F.struct(closed.alias("closed"), *candles.drop("symbol").columns)
    ends = candles.groupBy("symbol", F.floor(closed / length).alias("_s")).agg(F.sort_array(F.collect_list(candle)).alias("c"))
    t = trades.withColumn("_s", F.floor(F.col("timestamp") / length))
    stretches = t.select("symbol", "_s").distinct().join(ends, ["symbol", "_s"], "full")
    earlier = Window.partitionBy("symbol").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.element_at("c", -1), ignorenulls=True).over(earlier)
    known = F.array_compact(F.concat(F.array(before), F.coalesce("c", F.array())))
    joined = t.join(stretches.select("symbol", "_s", known.alias("_known")), ["symbol", "_s"], "left")
    open_then = F.filter("_known", lambda c: c["closed"] <= F.col("timestamp"))
    return joined.withColumn("candle", F.try_element_at(open_then, F.lit(-1))).drop("_s", "_known")
