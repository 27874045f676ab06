"""Input that is almost right. All messages, frames and pages here are made up for the tests."""

import datetime as dt

from helpers import envelopes
from pyspark.sql import functions as F

from tickwise.plans.models import fit_returns, return_errors
from tickwise.schemas import MODEL_FEATURES, MODEL_LABEL, TRADE_FIELDS
from tickwise.sources.pages import audit_fetches, normalize_candles
from tickwise.sources.topics import decode_trades, message_status, with_event_time
from tickwise.sources.watchlist import keep_tracked

TRADE = '{"symbol":"a","price":1.5,"quantity":2.0,"timestamp":%d,"trade_id":7,"is_buyer_maker":true}'
GOOD = TRADE % 1_700_000_000_000


def test_text_after_the_object_makes_a_message_unparseable(spark):
    values = [GOOD, GOOD + " xyz", GOOD + GOOD, GOOD + "}", GOOD + "]", GOOD + "," + GOOD, f"[{GOOD}]", " " + GOOD + "\n"]
    rows = [("a", v, 0, i, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    judged = message_status(decode_trades(envelopes(spark, rows))).orderBy("offset").collect()
    assert [r.reason for r in judged] == [None] + ["unparseable"] * 6 + [None]
    assert all(r[c] is None for r in judged[1:7] for c in TRADE_FIELDS)


def test_time_that_no_timestamp_holds_is_null(spark):
    rows = [("a", TRADE % ms, 0, i, dt.datetime(2024, 1, 1)) for i, ms in enumerate((2**62, -(2**62), 1_500))]
    times = with_event_time(decode_trades(envelopes(spark, rows))).orderBy("offset").select(F.unix_millis("timestamp"))
    assert [r[0] for r in times.collect()] == [None, None, 1_500]


def test_watchlist_ignores_tabs_and_line_breaks(spark):
    watchlist = spark.createDataFrame([("A\t",), ("\n b ",)], "symbol string")
    kept = keep_tracked(spark.createDataFrame([("a",), ("B\t",), ("c",)], "symbol string"), watchlist)
    assert sorted(r.symbol for r in kept.collect()) == ["B\t", "a"]


def test_damaged_element_leaves_the_other_candles_of_its_page(spark):
    payloads = ['[[5,"1.5"],{"a":1},[9,"2d"]]', "[1,2]", '{"code":1}', "[] x"]
    rows = [(i, "A", "4h", i, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)]
    found = spark.createDataFrame(
        rows, "page_id long, symbol string, interval string, end_time long, fetched_at timestamp, payload string")
    candles = normalize_candles(found).orderBy("page_id", "position").select("page_id", "position", "open_time", "open")
    assert [tuple(r) for r in candles.collect()] == [
        (0, 0, 5, 1.5), (0, 1, None, None), (0, 2, 9, None), (1, 0, None, None), (1, 1, None, None)]
    audit = audit_fetches(found).orderBy("end_time").select("error_pages", "candles", "first_open", "last_open")
    assert [tuple(r) for r in audit.collect()] == [(0, 3, 5, 9), (0, 2, None, None), (1, 0, None, None), (1, 0, None, None)]


def test_regression_recovers_a_known_relation(spark):
    inputs = [F.randn(i).alias(c) for i, c in enumerate(MODEL_FEATURES)]
    rows = spark.range(500).select(*inputs).withColumn(MODEL_LABEL, 3 * F.col("momentum_1") - F.col("rsi_14") + 1)
    errors = return_errors(fit_returns(rows), rows).first()
    assert errors.test_rows == 500 and errors.rmse < 0.05 < 1 < errors.rmse_of_no_change
