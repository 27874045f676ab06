"""The row-block layout gives the same preset as one partition per symbol."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from test_ema import sequential
from tickwise.operators.indicators import Preset, add_all_features
from tickwise.operators.long_series import add_all_features_long, min_rows_per_block
from tickwise.plans.features import preset_over

SMALL = Preset(sma=(3, 6), ema=(3, 6), bollinger_n=5, rsi_n=4, macd_fast=3, macd_slow=9, macd_signal=4,
               volatility_n=6, momentum=(1, 3), horizons=(1, 2))


@pytest.fixture(scope="module")
def long_frame(spark):
    q = min_rows_per_block(SMALL)
    rng = random.Random(1)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for sym, n in [("a", 2 * q + 77), ("b", q - 5), ("c", q + 1)]:
        t = t0
        for k in range(n):
            t += dt.timedelta(minutes=rng.choice([1, 1, 2, 30, 2000]))
            x = rng.uniform(1, 100)
            if (sym == "c" and k == 1) or (sym == "b" and k == n - 40):
                x = None
            if sym == "a" and k % 500 == 7:
                x = 0.0
            rows.append((sym, t, x))
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double").repartition(6)
    return df, q


def _close(x, y):
    if x is None or y is None:
        return x is None and y is None
    return abs(x - y) <= 1e-12 * max(1.0, abs(x))


def test_long_layout_equals_per_symbol(long_frame):
    df, q = long_frame
    a = {(r.symbol, r.timestamp): r for r in add_all_features(df, preset=SMALL).collect()}
    b = {(r.symbol, r.timestamp): r for r in add_all_features_long(df, preset=SMALL, rows_per_block=q).collect()}
    assert a.keys() == b.keys()
    for key in a:
        for c in SMALL.feature_names():
            assert _close(a[key][c], b[key][c]), (key, c, a[key][c], b[key][c])


def test_long_layout_ema_is_the_recurrence(long_frame):
    df, q = long_frame
    rows = add_all_features_long(df.where(F.col("symbol") == "a"), preset=SMALL, rows_per_block=q)
    rows = sorted(rows.collect(), key=lambda r: r.timestamp)
    xs = [r.price for r in rows]
    for n in (3, 6, 9):
        ref = sequential(xs, n)
        carried = 0
        for i, (r, e) in enumerate(zip(rows, ref)):
            assert _close(r[f"ema_{n}"], e) or abs(r[f"ema_{n}"] - e) <= 1e-13 * abs(e), (n, i)
            carried += i >= q and e is not None
        assert carried > 0


def test_block_too_small_is_refused(long_frame):
    df, q = long_frame
    with pytest.raises(ValueError):
        add_all_features_long(df, preset=SMALL, rows_per_block=q - 1)


def test_preset_over_gives_the_same_for_any_block_length(spark, long_frame):
    df, q = long_frame
    expected = {(r.symbol, r.timestamp): r for r in add_all_features(df, preset=SMALL).collect()}
    for block in (q, 10 * q):
        got = {(r.symbol, r.timestamp): r for r in preset_over(df, preset=SMALL, rows_per_block=block).collect()}
        assert got.keys() == expected.keys()
        for key in got:
            for c in SMALL.feature_names():
                assert _close(got[key][c], expected[key][c]), (block, key, c)


def test_tasks_grow_with_the_rows(spark, capsys):
    q = min_rows_per_block(SMALL)
    minute = F.timestamp_seconds(F.col("id") * 60)
    series = spark.range(20 * q).select(F.lit("a").alias("symbol"), minute.alias("timestamp"), F.col("id").cast("double").alias("price"))
    preset_over(series, preset=SMALL, rows_per_block=q).explain()
    plan = capsys.readouterr().out
    for part in ("_tb", "_q", "_t"):
        assert re.search(rf"hashpartitioning\(symbol#\d+, {part}#\d+L?, 21\), REPARTITION_BY_NUM", plan)
