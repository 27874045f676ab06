"""Research jobs over trades and candles: labels, quantity bars, correlations and repaired bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.asof import with_last_candle
from tickwise.operators.barriers import triple_barrier_labels
from tickwise.operators.bars import volume_bars
from tickwise.operators.correlation import candle_changes, symbol_correlations
from tickwise.operators.dedup import most_complete_candles
from tickwise.operators.lateness import corrected_bars
from tickwise.operators.patterns import repeated_patterns
from tickwise.operators.regimes import volatility_regimes
from tickwise.plans.candles import continuous_candle_features_job
from tickwise.plans.common import bars, candle_messages, trade_messages
from tickwise.session import new_work_dir, shared_dir


def four_hour_history(spark: SparkSession, root: str) -> DataFrame:
    """The candle topic's deduplicated 4-hour candles per lower-cased symbol."""
    history = candle_messages(spark, root).where(F.col("interval") == "4h")
    return most_complete_candles(history, F.lower("symbol"))


def triple_barrier_labels_job(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars labelled by what comes first within four hours: 1 % up, 1 % down, or neither."""
    return triple_barrier_labels(bars(spark, root, "1 minute"))


def trades_with_last_candle_job(spark: SparkSession, root: str) -> DataFrame:
    """Each trade message beside the last 4-hour candle closed before it, to see prices against what was known."""
    shared_dir(spark)
    trades = trade_messages(spark, root).where("symbol IS NOT NULL AND timestamp IS NOT NULL").select(
        "partition", "offset", F.lower("symbol").alias("symbol"), "timestamp", "price").checkpoint()
    candles = continuous_candle_features_job(spark, root).select("symbol", "open_time", "price", "rsi_14")
    close = F.col("candle.price")
    return with_last_candle(trades, candles).select(
        "partition", "offset", "symbol", "timestamp", "price", F.col("candle.open_time").alias("candle_open_time"),
        close.alias("candle_close"), F.col("candle.rsi_14").alias("candle_rsi_14"),
        (F.try_divide(F.col("price") - close, close) * 100).alias("pct_from_close"))


def volume_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Price bars that close after a traded quantity of 100, so that busy hours give more bars."""
    return volume_bars(trade_messages(spark, root))


def symbol_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of 4-hour price changes for every pair of symbols in the candle history."""
    return symbol_correlations(candle_changes(four_hour_history(spark, root)))


def repeated_price_patterns_job(spark: SparkSession, root: str) -> DataFrame:
    """Every four-day stretch of a symbol's candles beside the earlier one most like it, and what the price did next."""
    return repeated_patterns(four_hour_history(spark, root))


def volatility_regimes_job(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's one-minute bars in calm and wild stretches of an hour or more of trading."""
    return volatility_regimes(bars(spark, root, "1 minute"))


def late_bar_corrections_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One-minute bars that closed before all their trades had arrived, corrected and written as a table."""
    out_dir = out_dir or new_work_dir(spark, "late_bar_corrections")
    corrected_bars(trade_messages(spark, root)).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)
