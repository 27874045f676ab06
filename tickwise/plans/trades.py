"""Jobs over the trade topic: decoding, bars, candles, validation and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.calendar import instant, calendar_columns
from tickwise.operators.bars import ohlcv_candles
from tickwise.operators.dedup import earliest_trade_copies
from tickwise.operators.gaps import bar_gaps
from tickwise.operators.lateness import lateness
from tickwise.plans.common import bars, timed_trades, trade_messages
from tickwise.schemas import INTERVAL_MS, TRADE_FIELDS
from tickwise.session import new_work_dir
from tickwise.sources.topics import encode_records, message_status, raw_messages, trade_message_columns
from tickwise.sources.watchlist import keep_tracked
from tickwise.session import read_table


def decode_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """Every trade message parsed into the fixed trade schema, with its key and position."""
    return trade_message_columns(trade_messages(spark, root))


def event_time_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trades with the epoch-millisecond time turned into an exact timestamp."""
    return timed_trades(spark, root).select("partition", "offset", *TRADE_FIELDS)


def time_features_job(spark: SparkSession, root: str) -> DataFrame:
    """UTC calendar fields of each message's trade time."""
    t = timed_trades(spark, root)
    return t.select("partition", "offset", "timestamp", *[c.alias(n) for n, c in calendar_columns(F.col("timestamp")).items()])


def bars_1m_job(spark: SparkSession, root: str) -> DataFrame:
    """Tumbling one-minute bars per symbol: mean trade price and total quantity."""
    return bars(spark, root, "1 minute")


def bars_4h_job(spark: SparkSession, root: str, duration: str = "4 hours", slide: str | None = None) -> DataFrame:
    """Bars of configurable duration and slide (four hours each by default)."""
    return bars(spark, root, duration, slide)


def sliding_bars_job(spark: SparkSession, root: str) -> DataFrame:
    """Four-hour bars sliding every hour: each trade counts in four overlapping bars."""
    return bars(spark, root, "4 hours", "1 hour")


def ohlcv_candles_job(spark: SparkSession, root: str, interval_ms: int = INTERVAL_MS["4h"]) -> DataFrame:
    """Exchange-style candles built from the trade topic."""
    return ohlcv_candles(trade_messages(spark, root), interval_ms)


def bar_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Stretches with no one-minute bar inside each symbol's bar history."""
    return bar_gaps(bars(spark, root, "1 minute"), 60)


def key_value_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose key text differs from the symbol in the value (null-safe)."""
    m = trade_messages(spark, root)
    return m.where(~F.col("key").eqNullSafe(F.col("symbol"))).select("partition", "offset", "key", "symbol")


def dedup_trade_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """One message per lower-cased symbol and trade id: the earliest copy."""
    return earliest_trade_copies(trade_messages(spark, root))


def symbol_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol as decoded: messages, distinct trades, first/last trade time, volume."""
    m = trade_messages(spark, root).where(F.col("symbol").isNotNull())
    return m.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("trade_id").alias("trades"),
        F.min(instant(F.col("timestamp"))).alias("first_trade"),
        F.max(instant(F.col("timestamp"))).alias("last_trade"),
        F.sum("quantity").alias("volume"),
    )


def quarantine_trade_messages_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Judge every message; write valid trades to a clean table and the rest,
    with a reason, to a quarantine folder. Returns one status row per message.

    One write fills both: ``out_dir/status=valid`` and ``out_dir/status=quarantined``."""
    out_dir = out_dir or new_work_dir(spark, "quarantine_trade_messages")
    judged = message_status(trade_messages(spark, root)).select(
        "partition", "offset", "key", "message_time", *TRADE_FIELDS, "status", "reason", "raw_value")
    judged.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return spark.read.schema(judged.schema).parquet(out_dir).select("partition", "offset", "status", "reason", "raw_value")


def late_trade_report_job(spark: SparkSession, root: str, delay_ms: int = 600_000) -> DataFrame:
    """Per symbol: messages, those arriving more than ``delay_ms`` behind the stream's
    progress, and the worst lateness in ms."""
    return lateness(trade_messages(spark, root), delay_ms)


def approx_trade_size_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol exact count and approximate 50/90/99% quantiles of trade quantity.

    percentile_approx keeps a mergeable sketch per partition, so a hot symbol is
    summarized map-side; accuracy 10,000 bounds the rank error at 0.01% of n.
    """
    m = trade_messages(spark, root).where(F.col("symbol").isNotNull() & F.col("quantity").isNotNull())
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], 10_000)
    return m.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "symbol", "n", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"))


def approx_unique_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and UTC day: exact messages and a HyperLogLog++ estimate of distinct trades."""
    m = trade_messages(spark, root).where(
        F.col("symbol").isNotNull() & F.col("timestamp").isNotNull() & F.col("trade_id").isNotNull())
    day = F.date_format(instant(F.col("timestamp")), "yyyy-MM-dd")
    return m.groupBy("symbol", day.alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("trade_id", 0.01).alias("approx_trades"),
    )


def trade_source_batch(spark: SparkSession, root: str) -> DataFrame:
    """The raw trade topic as text (batch view of the stream)."""
    return raw_messages(read_table(spark, root, "trade_envelopes"))


def filter_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded trade messages of the watchlist's symbols (trimmed, case ignored);
    the decoded columns are unchanged and watchlist repeats never duplicate a row."""
    m = trade_messages(spark, root).where(F.col("symbol").isNotNull())
    kept = keep_tracked(m, read_table(spark, root, "watchlist"))
    return kept.select("partition", "offset", *TRADE_FIELDS)


def encode_records_job(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars as keyed messages: key = symbol, value = JSON of every bar column."""
    return encode_records(bars(spark, root, "1 minute"))
