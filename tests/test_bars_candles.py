"""Bars and candles built from trades."""

import datetime as dt

from pyspark.sql import functions as F

from tickwise.operators.bars import ohlcv_candles, time_bars

# trade_id, timestamp (ms), price, quantity, is_buyer_maker
TRADES = [(1, 1704067200000, 100.0, 1.0, False), (2, 1704067230000, 104.0, 3.0, True),
          (3, 1704067259999, 99.0, 2.0, False), (4, 1704067260000, 102.0, 0.5, True)]


def _trades(spark, rows=TRADES, symbol="aaausdt"):
    data = [(symbol, p, q, t, i, m, 0, i) for i, t, p, q, m in rows]
    return spark.createDataFrame(
        data, "symbol string, price double, quantity double, timestamp long, trade_id long, is_buyer_maker boolean, "
              "partition int, offset long")


def test_minute_and_four_hour_bars(spark):
    t = _trades(spark).withColumn("timestamp", F.timestamp_millis("timestamp"))
    one = time_bars(t, "1 minute").orderBy("window_start").collect()
    assert [(r.price, r.volume) for r in one] == [(101.0, 6.0), (102.0, 0.5)]
    assert one[0].window_start == dt.datetime(2024, 1, 1) and one[0].timestamp == one[0].window_start
    assert one[0].window_end == dt.datetime(2024, 1, 1, 0, 1)
    four = time_bars(t, "4 hours").collect()
    assert [(r.price, r.volume) for r in four] == [(101.25, 6.5)]


def test_sliding_bars_count_each_trade_in_every_window(spark):
    t = _trades(spark).withColumn("timestamp", F.timestamp_millis("timestamp"))
    rows = time_bars(t, "4 hours", "1 hour").orderBy("window_start").collect()
    assert len(rows) == 4
    assert all(r.volume == 6.5 for r in rows)
    assert rows[-1].window_start == dt.datetime(2024, 1, 1) and rows[0].window_start == dt.datetime(2023, 12, 31, 21)


def test_bars_drop_null_keys_and_times_and_keep_null_price(spark):
    rows = [("a", None, 1.0, dt.datetime(2024, 1, 1)), (None, 1.0, 1.0, dt.datetime(2024, 1, 1)),
            ("a", 1.0, 1.0, None), ("b", None, None, dt.datetime(2024, 1, 1))]
    t = spark.createDataFrame(rows, "symbol string, price double, quantity double, timestamp timestamp")
    got = {r.symbol: (r.price, r.volume) for r in time_bars(t).collect()}
    assert got == {"a": (None, 1.0), "b": (None, None)}


def test_candle_golden(spark):
    c = ohlcv_candles(_trades(spark)).collect()
    assert len(c) == 1
    r = c[0]
    assert (r.open_time, r.open, r.high, r.low, r.close, r.volume, r.close_time, r.quote_asset_volume,
            r.number_of_trades, r.taker_buy_base_asset_volume, r.taker_buy_quote_asset_volume, r.interval) == (
        1704067200000, 100.0, 104.0, 99.0, 102.0, 6.5, 1704081599999, 661.0, 4, 3.0, 298.0, "4h")


def test_candle_counts_a_repeated_trade_once_and_orders_ties_by_id(spark):
    rows = TRADES + [(2, 1704067230000, 104.0, 3.0, True)]
    rows += [(6, 1704067300000, 50.0, 1.0, True), (5, 1704067300000, 60.0, 1.0, True)]
    r = ohlcv_candles(_trades(spark, rows)).first()
    assert r.number_of_trades == 6 and r.volume == 8.5
    assert r.close == 50.0
