"""Indicator jobs over 4-hour bars, one-minute bars and candles built from trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.calendar import instant
from tickwise.operators.bars import ohlcv_candles
from tickwise.operators.ema import add_ema
from tickwise.operators.indicators import (
    Preset,
    Series,
    add_bollinger,
    add_macd,
    add_momentum,
    add_rsi,
    add_sma,
    add_targets,
    add_volatility,
)
from tickwise.operators.long_series import DEFAULT_ROWS_PER_BLOCK, add_all_features_long
from tickwise.plans.common import bars, trade_messages
from tickwise.session import shared_dir
from tickwise.schemas import BAR_COLUMNS, MODEL_ALIASES, MODEL_FEATURES, MODEL_LABEL, NON_LABEL_FEATURES

_ID = ["symbol", "timestamp", "price"]


def preset_over(series_df: DataFrame, series: Series = Series(), labels: bool = True, preset: Preset = Preset(),
                rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The indicator preset over a series table, in blocks of rows.

    The series is materialized first with a reliable checkpoint in the shared folder,
    which also cuts lineage, so a lost executor during the window stage does not re-run
    the decoding upstream. It is then cut into row blocks, so a key with a long history
    spreads over many tasks. There is a task for each block's worth of rows, so that the memory
    of a task does not grow with the table.
    """
    spark = series_df.sparkSession
    shared_dir(spark)
    stored = series_df.checkpoint()
    tasks = max(spark.sparkContext.defaultParallelism, stored.count() // rows_per_block + 1)
    return add_all_features_long(stored, series, preset=preset, labels=labels, rows_per_block=rows_per_block, tasks=tasks)


def sma_job(spark: SparkSession, root: str, periods=(3, 6, 12, 24, 72)) -> DataFrame:
    """Simple moving averages of 4-hour bar price per symbol."""
    return add_sma(bars(spark, root).select(*_ID), periods)


def ema_job(spark: SparkSession, root: str, periods=(3, 6, 12, 24, 72)) -> DataFrame:
    """Exponential moving averages of 4-hour bar price, seeded by the expanding mean."""
    return add_ema(bars(spark, root).select(*_ID), periods)


def bollinger_job(spark: SparkSession, root: str, n: int = 24, k: float = 2) -> DataFrame:
    """Bollinger bands of 4-hour bar price."""
    return add_bollinger(bars(spark, root).select(*_ID), n, k)


def rsi_job(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Relative strength index of 4-hour bar price."""
    return add_rsi(bars(spark, root).select(*_ID), n)


def macd_job(spark: SparkSession, root: str, fast: int = 3, slow: int = 9, signal: int = 4) -> DataFrame:
    """MACD of 4-hour bar price with a simple-mean signal line."""
    out = add_macd(bars(spark, root).select(*_ID), fast, slow, signal)
    return out.select(*_ID, f"ema_{slow}", "macd_line", "macd_signal", "macd_histogram")


def volatility_job(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """Rolling volatility of 4-hour bar price."""
    return add_volatility(bars(spark, root).select(*_ID), n)


def momentum_job(spark: SparkSession, root: str, periods=(1, 3, 6, 12)) -> DataFrame:
    """Percentage change of each 4-hour bar against k bars earlier."""
    return add_momentum(bars(spark, root).select(*_ID), periods)


def targets_job(spark: SparkSession, root: str, horizons=(1,)) -> DataFrame:
    """Forward labels on 4-hour bars."""
    return add_targets(bars(spark, root).select(*_ID), horizons)


def multi_horizon_targets_job(spark: SparkSession, root: str) -> DataFrame:
    """Forward labels for 1, 3 and 6 bars ahead at once."""
    return add_targets(bars(spark, root).select(*_ID), (1, 3, 6))


def bar_sma_momentum_job(spark: SparkSession, root: str) -> DataFrame:
    """4-hour mean price, its 6-bar average and its 1-bar momentum per symbol."""
    b = bars(spark, root).select("symbol", "window_start", "timestamp", "price")
    out = add_momentum(add_sma(b, (6,)), (1,))
    return out.select("symbol", "window_start", "price", "sma_6", "momentum_1")


def all_features_job(spark: SparkSession, root: str, duration: str = "4 hours") -> DataFrame:
    """The full indicator preset over per-symbol bars (4-hour by default)."""
    return preset_over(bars(spark, root, duration))


def batch_minute_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The preset over every one-minute bar of the trade topic, labels included."""
    return preset_over(bars(spark, root, "1 minute"))


def latest_features_per_symbol_job(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's most recent 4-hour bar with its non-label features.

    A max_by aggregation (partial per partition) rather than a ranking window.
    """
    f = preset_over(bars(spark, root), labels=False)
    cols = [c for c in BAR_COLUMNS if c != "symbol"] + NON_LABEL_FEATURES
    return f.groupBy("symbol").agg(F.max_by(F.struct(*cols), F.col("timestamp")).alias("_r")).select("symbol", "_r.*")


def training_rows(features: DataFrame) -> DataFrame:
    """symbol, timestamp, the 28 model inputs (with their aliases) and the label;
    rows with any null among them are dropped."""
    cols = [F.col(MODEL_ALIASES.get(c, c)).alias(c) for c in MODEL_FEATURES]
    out = features.select("symbol", "timestamp", *cols, F.col(MODEL_LABEL))
    return out.dropna()


def training_set_job(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs and the next-bar percentage change label over 4-hour bars."""
    return training_rows(preset_over(bars(spark, root)))


def candle_series(candles: DataFrame) -> DataFrame:
    """A candle table as a series: timestamp = open time as an instant, price = close."""
    return candles.withColumns({"timestamp": instant(F.col("open_time")), "price": F.col("close")})


def trade_candle_features_job(spark: SparkSession, root: str) -> DataFrame:
    """4-hour candles built from trades, with the preset over their closes."""
    c = candle_series(ohlcv_candles(trade_messages(spark, root)))
    c = c.select("symbol", "open_time", "timestamp", "price", "volume")
    return preset_over(c, Series(("symbol",), ("timestamp",), "price"))
