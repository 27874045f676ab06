"""Jobs over the candle topic: deduplication, history selection, features, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.bars import ohlcv_candles
from tickwise.operators.dedup import most_complete_candles
from tickwise.operators.gaps import candle_gaps
from tickwise.operators.indicators import Series
from tickwise.plans.common import candle_messages, trade_messages
from tickwise.plans.features import candle_series, preset_over, training_rows
from tickwise.schemas import CANDLE_FIELDS
from tickwise.session import new_work_dir, read_table
from tickwise.sources.watchlist import clean_symbol

DAY_MS = 86_400_000


def dedup_candles_job(spark: SparkSession, root: str) -> DataFrame:
    """Republished candles collapsed to the most complete copy per symbol, interval and open time."""
    return most_complete_candles(candle_messages(spark, root)).drop("message_time")


def candle_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing candles in each symbol's deduplicated history."""
    return candle_gaps(most_complete_candles(candle_messages(spark, root)))


def lookback_filter(as_of_ms: int, months) -> "F.Column":
    """as_of - months * 30 days <= open_time <= as_of (both inclusive)."""
    lo = F.lit(as_of_ms) - months * F.lit(30 * DAY_MS)
    return (F.col("open_time") >= lo) & (F.col("open_time") <= F.lit(as_of_ms))


def history_lookback_job(spark: SparkSession, root: str, as_of_ms: int | None = None, months: int = 3) -> DataFrame:
    """Candle messages (repeats included) opened within ``months`` 30-day months before
    ``as_of_ms``. Without ``as_of_ms`` the latest message time of the topic is used."""
    m = candle_messages(spark, root)
    if as_of_ms is None:
        as_of_ms = latest_message_ms(m)
    return m.where(F.col("open_time").isNotNull() & lookback_filter(as_of_ms, F.lit(months))).select(
        "partition", "offset", *CANDLE_FIELDS)


def latest_message_ms(messages: DataFrame) -> int:
    """The topic's latest message time in epoch ms (a single aggregate value)."""
    return messages.agg(F.max(F.unix_millis("message_time"))).first()[0]


def history_for_watchlist_job(spark: SparkSession, root: str, as_of_ms: int | None = None) -> DataFrame:
    """For every watchlist entry, the deduplicated candles of its interval opened within
    its lookback (null means 3 months) before ``as_of_ms``; overlapping entries never
    duplicate a candle. Without ``as_of_ms`` the latest message time is used."""
    m = candle_messages(spark, root)
    if as_of_ms is None:
        as_of_ms = latest_message_ms(m)
    candles = most_complete_candles(m)
    wants = read_table(spark, root, "watchlist").select(
        clean_symbol(F.col("symbol")).alias("w_symbol"),
        F.col("kline_interval").alias("w_interval"),
        F.coalesce(F.col("lookback_months"), F.lit(3)).alias("w_months"),
    ).distinct()
    cond = (
        (F.col("symbol") == F.col("w_symbol"))
        & (F.col("interval") == F.col("w_interval"))
        & lookback_filter(as_of_ms, F.col("w_months"))
    )
    return candles.join(wants, cond, "left_semi").select(*CANDLE_FIELDS)


def candle_features(candles: DataFrame, labels: bool = True) -> DataFrame:
    """The preset over each (symbol, interval) candle history in open-time order."""
    c = candle_series(candles).select(
        "symbol", "interval", "open_time", "timestamp", "price", "volume", "number_of_trades")
    return preset_over(c, Series(("symbol", "interval"), ("timestamp",), "price"), labels=labels)


def candle_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated topic candles enriched with the indicator preset."""
    return candle_features(most_complete_candles(candle_messages(spark, root)))


def candle_training_table_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicated candles -> preset -> model inputs and label, written as a table."""
    out_dir = out_dir or new_work_dir(spark, "candle_training_table")
    rows = training_rows(candle_features(most_complete_candles(candle_messages(spark, root))))
    rows.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def continuous_candle_features_job(spark: SparkSession, root: str) -> DataFrame:
    """One 4-hour series per lower-cased symbol from the candle history and the trades, with the preset.

    Each fills the other's gaps. Where both have a candle, the one of more trades is kept
    whole, and on a tie that of the history; ``source`` says which.
    """
    built, topic = four_hour_candles(spark, root)
    columns = ["symbol", "open_time", "close", "volume", "number_of_trades"]
    both = built.select(*columns, F.lit("trades").alias("source")).union(topic.select(*columns, F.lit("topic").alias("source")))
    rank = F.struct(F.coalesce("number_of_trades", F.lit(-(2**63))), F.col("source") == "topic")
    kept = both.groupBy("symbol", "open_time").agg(F.max_by(F.struct(*columns[2:], "source"), rank).alias("c"))
    series = candle_series(kept.select("symbol", "open_time", "c.*"))
    series = series.select("symbol", "open_time", "timestamp", "price", "volume", "number_of_trades", "source")
    return preset_over(series, Series(("symbol",), ("timestamp",), "price"))


def four_hour_candles(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """4-hour candles per lower-cased symbol: those built from the trades, and the topic's deduplicated ones."""
    built = ohlcv_candles(trade_messages(spark, root).withColumn("symbol", F.lower("symbol")))
    history = candle_messages(spark, root).where(F.col("interval") == "4h")
    return built, most_complete_candles(history, F.lower(F.col("symbol")))


def candle_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """4-hour candles built from trades against the topic's deduplicated 4-hour candles,
    per lower-cased symbol and open time; status says which side has the candle."""
    built, topic = four_hour_candles(spark, root)
    built = built.select(
        "symbol", "open_time", F.col("close").alias("trade_close"), F.col("volume").alias("trade_volume"),
        F.col("number_of_trades").alias("trade_count"), F.lit(True).alias("_t"))
    topic = topic.select(
        "symbol", "open_time", F.col("close").alias("topic_close"), F.col("volume").alias("topic_volume"),
        F.col("number_of_trades").alias("topic_count"), F.lit(True).alias("_p"))
    j = built.join(topic, ["symbol", "open_time"], "full_outer")
    status = (F.when(F.col("_t") & F.col("_p"), F.lit("both"))
              .when(F.col("_t"), F.lit("trades_only")).otherwise(F.lit("topic_only")))
    diff = F.try_divide(F.col("trade_close") - F.col("topic_close"), F.col("topic_close")) * F.lit(100.0)
    return j.select(
        "symbol", "open_time", F.coalesce(status, F.lit("topic_only")).alias("status"), "trade_close", "topic_close",
        "trade_volume", "topic_volume", "trade_count", "topic_count", diff.alias("close_diff_pct"))
