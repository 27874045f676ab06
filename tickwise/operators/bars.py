"""Event-time bars and exchange-style OHLCV candles built from trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.schemas import INTERVAL_MS


def time_bars(trades: DataFrame, duration: str = "1 minute", slide: str | None = None,
              key: str = "symbol", time_column: str = "timestamp",
              price: str = "price", quantity: str = "quantity") -> DataFrame:
    """Per key and epoch-aligned window [start, start + duration), starting every ``slide``.

    price = mean of non-null prices (unweighted), volume = sum of non-null quantities;
    every row counts, repeats included. Rows with a null key or time are dropped.
    Output: key, window_start, window_end, price, volume, timestamp (= window_start).
    The aggregation is partial-then-final, so a hot key is combined map-side.
    """
    window = F.window(F.col(time_column), duration, slide or duration)
    return (
        trades.where(F.col(key).isNotNull() & F.col(time_column).isNotNull())
        .groupBy(F.col(key), window.alias("w"))
        .agg(F.avg(price).alias("price"), F.sum(quantity).alias("volume"))
        .select(
            F.col(key),
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "price",
            "volume",
            F.col("w.start").alias("timestamp"),
        )
    )


def interval_label(interval_ms: int) -> str:
    for label, ms in INTERVAL_MS.items():
        if ms == interval_ms:
            return label
    return f"{interval_ms}ms"


def complete_trades(trades: DataFrame, key: str = "symbol") -> DataFrame:
    """The trades that candles count: those with key, price, quantity, time and id."""
    return trades.where(
        F.col(key).isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
        & F.col("timestamp").isNotNull() & F.col("trade_id").isNotNull()
    ).select(key, "trade_id", "price", "quantity", "timestamp", "is_buyer_maker", "partition", "offset")


def first_copy_per_trade(trades: DataFrame, key: str = "symbol") -> DataFrame:
    """One row per (key, trade_id): the copy at the lowest (partition, offset)."""
    payload = [c for c in trades.columns if c not in (key, "trade_id")]
    return (
        trades.groupBy(key, "trade_id")
        .agg(F.min_by(F.struct(*payload), F.struct("partition", "offset")).alias("_t"))
        .select(key, "trade_id", "_t.*")
    )


def candle_aggregates(key: str = "symbol"):
    """Aggregate expressions of one candle over its trades (ordered by time, trade id)."""
    order = F.struct("timestamp", "trade_id")
    notional = F.col("price") * F.col("quantity")
    taker_buy = F.col("is_buyer_maker") == F.lit(False)
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("quantity").alias("volume"),
        F.sum(notional).alias("quote_asset_volume"),
        F.count(F.lit(1)).alias("number_of_trades"),
        F.coalesce(F.sum(F.when(taker_buy, F.col("quantity"))), F.lit(0.0)).alias("taker_buy_base_asset_volume"),
        F.coalesce(F.sum(F.when(taker_buy, notional)), F.lit(0.0)).alias("taker_buy_quote_asset_volume"),
    ]


CANDLE_OUTPUT = [
    "symbol", "open_time", "open", "high", "low", "close", "volume", "close_time",
    "quote_asset_volume", "number_of_trades", "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume", "interval",
]


def ohlcv_candles(trades: DataFrame, interval_ms: int = INTERVAL_MS["4h"], key: str = "symbol",
                  dedupe: bool = True) -> DataFrame:
    """Exchange-style candles per key and tumbling epoch-aligned interval.

    Input: trades with key, price, quantity, timestamp (epoch ms), trade_id,
    is_buyer_maker, partition and offset. Trades missing any of key, price,
    quantity, timestamp or trade_id are ignored; a trade id repeated within a key
    counts once. open/close are the first/last trade by (timestamp, trade_id);
    close_time is the interval end minus 1 ms; taker-buy volumes sum the trades
    whose is_buyer_maker is false.
    """
    complete = complete_trades(trades, key)
    unique = first_copy_per_trade(complete, key) if dedupe else complete
    open_time = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(interval_ms))
    return (
        unique.withColumn("open_time", open_time)
        .groupBy(key, "open_time")
        .agg(*candle_aggregates(key))
        .withColumns(
            {
                "close_time": F.col("open_time") + F.lit(interval_ms - 1),
                "interval": F.lit(interval_label(interval_ms)),
            }
        )
        .select(key, *CANDLE_OUTPUT[1:])
    )


def volume_bars(trades: DataFrame, size: int = 100, bucket_ms: int = 3_600_000) -> DataFrame:
    """Bars per symbol that close after a traded quantity of ``size`` instead of a set time.

    A trade belongs to bar floor(S / size), where S is the quantity its symbol traded before
    it, by (timestamp, trade_id). Trades are not split, so a large one can overfill its bar and
    the next numbers are skipped. A bar not yet full gives no row. Quantities are rounded to 8
    decimals and added exactly; those then not above 0, or above 1e12, are ignored.

    The running sum has two levels, stretches of ``bucket_ms`` and trades within one, so a
    busy symbol spreads over many tasks.
    """
    t = first_copy_per_trade(complete_trades(trades)).select(
        "symbol", "timestamp", "trade_id", "price", F.col("quantity").try_cast("decimal(38,8)").alias("q"),
        F.floor(F.col("timestamp") / F.lit(bucket_ms)).alias("_b"),
    ).where("q > 0 AND q <= 1000000000000").withColumn("q", F.col("q").cast("decimal(21,8)"))
    earlier = Window.partitionBy("symbol").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sums = t.groupBy("symbol", "_b").agg(F.sum("q").alias("_q"))
    sums = sums.select("symbol", "_b", F.coalesce(F.sum("_q").over(earlier), F.lit(0)).cast("decimal(38,8)").alias("_before"))
    inside = Window.partitionBy("symbol", "_b").orderBy("timestamp", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("_sum", F.sum("q").over(inside)).join(sums, ["symbol", "_b"])
    t = t.withColumn("_after", (F.col("_before") + F.col("_sum")).cast("decimal(38,8)"))
    t = t.withColumn("bar", F.expr(f"CAST(_after - q AS decimal(38,8)) div {size}"))
    order = F.struct("timestamp", "trade_id")
    bars = t.groupBy("symbol", "bar").agg(
        F.min("timestamp").alias("start_time"), F.max("timestamp").alias("end_time"),
        F.min_by("price", order).alias("open"), F.max_by("price", order).alias("close"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.sum("q").cast("double").alias("volume"),
        F.count(F.lit(1)).alias("number_of_trades"), F.max("_after").alias("_after"))
    return bars.where(F.expr(f"_after div {size} > bar")).select(
        "symbol", "bar", "start_time", "end_time", "open", "high", "low", "close", "volume", "number_of_trades")
