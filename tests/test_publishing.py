"""What the publishing jobs write to their topics, and how near the sketches come to exact values."""

import os

import pytest
from pyspark.sql import functions as F

from tickwise.plans import pages, trades
from tickwise.plans.common import trade_messages
from tickwise.schemas import CANDLE_FIELDS, CANDLE_SCHEMA
from tickwise.streaming import queries as streams


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def assert_published(messages, schema, expected):
    """Every expected row is sent once, keyed by its symbol, and nothing else is."""
    sent = messages.select(F.col("key").cast("string"), F.from_json(F.col("value").cast("string"), schema).alias("v"))
    sent = sent.select("key", "v.*")
    expected = expected.select(F.col("symbol").alias("key"), *expected.columns)
    assert expected.count() > 0
    assert sent.exceptAll(expected).isEmpty() and expected.exceptAll(sent).isEmpty()


def test_published_candles(spark, small):
    expected = pages.normalize_candles_job(spark, small).select(*CANDLE_FIELDS)
    assert_published(pages.publish_candles_job(spark, small), CANDLE_SCHEMA, expected)


def test_published_features(spark, small):
    expected = streams.stream_features_job(spark, small)
    assert_published(streams.feature_sink_job(spark, small), expected.schema, expected)


def test_quantile_ranks_are_within_one_percent(spark, small):
    sizes = trade_messages(spark, small).where("quantity is not null")
    found = sizes.join(trades.approx_trade_size_quantiles_job(spark, small), "symbol")
    for name, p in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
        ranks = found.groupBy("symbol").agg(
            F.avg((F.col("quantity") <= F.col(name)).cast("double")).alias("upto"),
            F.avg((F.col("quantity") < F.col(name)).cast("double")).alias("below")).collect()
        assert ranks and all(r.upto >= p - 0.01 and r.below <= p + 0.01 for r in ranks)


def test_distinct_trades_are_within_five_percent(spark, small):
    m = trade_messages(spark, small).where("trade_id is not null and timestamp is not null")
    day = F.date_format(F.timestamp_millis("timestamp"), "yyyy-MM-dd").alias("day")
    exact = m.groupBy("symbol", day).agg(F.countDistinct("trade_id").alias("exact"))
    both = trades.approx_unique_trades_job(spark, small).join(exact, ["symbol", "day"]).collect()
    assert both and all(abs(r.approx_trades - r.exact) <= 0.05 * r.exact for r in both)
