"""Backfill jobs over raw candle history pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.schemas import CANDLE_FIELDS, CANDLE_SCHEMA
from tickwise.session import new_work_dir, read_table, use_utc
from tickwise.sources.pages import audit_fetches, normalize_candles
from tickwise.sources.topics import write_topic
from tickwise.sources.watchlist import tracked_symbols


def _pages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "candle_pages")


def normalize_candles_job(spark: SparkSession, root: str) -> DataFrame:
    """One typed candle per array element of every history page."""
    return normalize_candles(_pages(spark, root))


def candle_page_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Per history fetch: pages, errors, candles, covered open times, clean ending."""
    return audit_fetches(_pages(spark, root))


def candle_messages_of(candles: DataFrame) -> DataFrame:
    """Keyed candle messages: key = symbol, value = exactly the 13 candle fields."""
    value = F.to_json(F.struct(*[F.col(c) for c in CANDLE_FIELDS]), {"ignoreNullFields": "false"})
    return candles.select(F.col("symbol").alias("key"), value.alias("value"))


def publish_candles_job(spark: SparkSession, root: str, topic_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Candles of every page written to the candle topic; returns the messages read back."""
    topic_dir = topic_dir or new_work_dir(spark, "candle_topic")
    messages = candle_messages_of(normalize_candles(_pages(spark, root)))
    write_topic(messages, topic_dir, fmt)
    return spark.read.parquet(topic_dir) if fmt == "parquet" else messages


def backfill_candle_history_job(spark: SparkSession, root: str, topic_dir: str | None = None,
                                fmt: str = "parquet") -> DataFrame:
    """Whole backfill job: pages of tracked symbols -> typed candles -> candle topic.
    Returns the published candles parsed back from the topic folder."""
    topic_dir = topic_dir or new_work_dir(spark, "candle_topic")
    tracked = tracked_symbols(read_table(spark, root, "watchlist"))
    pages = _pages(spark, root).join(tracked, F.lower("symbol") == F.col("tracked"), "left_semi")
    candles = normalize_candles(pages)
    write_topic(candle_messages_of(candles), topic_dir, fmt)
    if fmt != "parquet":
        return candles.select(*CANDLE_FIELDS)
    back = spark.read.parquet(topic_dir)
    return back.select(F.from_json("value", CANDLE_SCHEMA).alias("c")).select("c.*")
