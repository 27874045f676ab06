"""Indicator formulas against hand-computed cases and their laws."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import T0, column, rounded, series_frame
from tickwise.functions.calendar import add_time_features
from tickwise.operators.indicators import (
    Preset,
    Series,
    add_all_features,
    add_bollinger,
    add_macd,
    add_momentum,
    add_rsi,
    add_sma,
    add_targets,
    add_volatility,
)
from tickwise.operators.ema import add_ema
from tickwise.schemas import FEATURE_COLUMNS

PRICES = [10, 12, 11, 15, 15, 9, 9, 9]


@pytest.fixture(scope="module")
def golden(spark):
    df = series_frame(spark, PRICES)
    df = add_sma(df, [3])
    df = add_ema(df, [3])
    df = add_bollinger(df, 3, 2)
    df = add_volatility(df, 3)
    df = add_rsi(df, 3)
    df = add_macd(df, 2, 3, 2)
    df = add_momentum(df, [1])
    df = add_targets(df, [1])
    return df.cache()


def test_sma_ema_bands(golden):
    assert rounded(column(golden, "sma_3")) == [10, 11, 11, 12.666667, 13.666667, 13, 11, 9]
    assert rounded(column(golden, "ema_3")) == [10, 11, 11, 13, 14, 11.5, 10.25, 9.625]
    assert rounded(column(golden, "volatility_3")) == [None, 1.414214, 1, 2.081666, 2.309401, 3.464102, 3.464102, 0]
    assert rounded(column(golden, "bb_upper_3")) == [None, 13.828427, 13, 16.829999, 18.285469, 19.928203, 17.928203, 9]
    assert rounded(column(golden, "bb_lower_3")) == [None, 8.171573, 9, 8.503335, 9.047865, 6.071797, 4.071797, 9]
    assert rounded(column(golden, "volatility_pct_3")) == [None, 11.785113, 9.090909, 13.877773, 15.396007, 38.490018, 38.490018, 0]
    assert column(golden, "bb_middle_3") == column(golden, "sma_3")


def test_rsi(golden):
    assert rounded(column(golden, "rsi_3")) == [100, 100, 66.666667, 85.714286, 80, 40, 0, 0]


def test_macd(golden):
    assert rounded(column(golden, "ema_2")) == [10, 11, 11, 13.666667, 14.555556, 10.851852, 9.617284, 9.205761]
    assert rounded(column(golden, "macd_line")) == [0, 0, 0, 0.666667, 0.555556, -0.648148, -0.632716, -0.419239]
    assert rounded(column(golden, "macd_signal")) == [0, 0, 0, 0.333333, 0.611111, -0.046296, -0.640432, -0.525977]
    assert rounded(column(golden, "macd_histogram")) == [0, 0, 0, 0.333333, -0.055556, -0.601852, 0.007716, 0.106739]


def test_momentum_targets(golden):
    assert rounded(column(golden, "momentum_1")) == [None, 20, -8.333333, 36.363636, 0, -40, 0, 0]
    assert column(golden, "target_price_1") == [12, 11, 15, 15, 9, 9, 9, None]
    assert rounded(column(golden, "target_pct_change_1")) == [20, -8.333333, 36.363636, 0, -40, 0, 0, None]
    assert column(golden, "target_direction_1") == [1, 0, 1, 0, 0, 0, 0, 0]


def test_calendar(spark):
    times = [dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 6, 23, 59, 59),
             dt.datetime(2024, 1, 7, 4, 0, 0), dt.datetime(2024, 2, 29, 12, 0, 0), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, timestamp timestamp")
    rows = add_time_features(df).orderBy("i").collect()
    got = [(r.hour_of_day, r.day_of_week, r.day_of_month, r.month, r.is_weekend) for r in rows]
    assert got == [(0, 2, 1, 1, 0), (23, 7, 6, 1, 1), (4, 1, 7, 1, 1), (12, 5, 29, 2, 0), (None, None, None, None, 0)]


def test_flat_prices(spark):
    df = add_targets(add_volatility(add_rsi(series_frame(spark, [5, 5, 5])), 3))
    assert column(df, "rsi_14") == [100, 100, 100]
    assert column(df, "volatility_3") == [None, 0, 0]
    assert column(df, "target_direction_1") == [0, 0, 0]


def test_zero_price(spark):
    df = add_targets(add_volatility(add_momentum(series_frame(spark, [2, 0, 3]), [1]), 3))
    assert rounded(column(df, "momentum_1")) == [None, -100, None]
    assert column(df, "volatility_pct_3")[1] is None
    assert column(df, "target_pct_change_1")[1] is None
    assert column(df, "target_direction_1")[1] == 0


def test_null_price(spark):
    df = add_ema(add_sma(series_frame(spark, [1, 2, None, 4]), [2]), [2])
    assert column(df, "sma_2") == [1, 1.5, 2, 4]
    assert column(df, "ema_2") == [1, 1.5, None, None]


def test_one_row(spark):
    df = add_all_features(series_frame(spark, [7]))
    r = df.first()
    assert r.sma_3 == 7 and r.ema_72 == 7
    assert r.bb_upper_24 is None and r.volatility_6 is None and r.momentum_1 is None
    assert r.rsi_14 == 100


def test_preset_columns_and_types(spark):
    df = add_all_features(series_frame(spark, PRICES))
    assert df.columns == ["symbol", "timestamp", "price"] + FEATURE_COLUMNS
    types = dict(df.dtypes)
    for name in FEATURE_COLUMNS:
        expected = "int" if name in ("hour_of_day", "day_of_week", "day_of_month", "month", "is_weekend",
                                     "target_direction_1") else "double"
        assert types[name] == expected, name


def _random_prices(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        out.append(None if rng.random() < 0.03 else round(rng.uniform(0, 50), 3))
    return out


def test_symbols_are_independent(spark):
    a = _random_prices(150, 1)
    b = _random_prices(120, 2)
    both = series_frame(spark, a, "aaa").unionByName(series_frame(spark, b, "bbb", step_hours=3))
    together = add_all_features(both)
    alone = add_all_features(series_frame(spark, a, "aaa"))
    cols = [c for c in FEATURE_COLUMNS]
    x = together.where(F.col("symbol") == "aaa").orderBy("timestamp").select(cols).collect()
    y = alone.orderBy("timestamp").select(cols).collect()
    assert x == y


def test_order_and_partitioning_do_not_matter(spark):
    prices = _random_prices(200, 3)
    df = series_frame(spark, prices)
    base = add_all_features(df).orderBy("timestamp").collect()
    shuffled = add_all_features(df.repartition(7).orderBy(F.rand(5))).orderBy("timestamp").collect()
    assert base == shuffled


def test_appending_changes_only_labels(spark):
    prices = _random_prices(100, 4)
    short = add_all_features(series_frame(spark, prices[:80])).orderBy("timestamp").collect()
    longer = add_all_features(series_frame(spark, prices)).orderBy("timestamp").limit(80).collect()
    labels = {"target_price_1", "target_pct_change_1", "target_direction_1"}
    for r1, r2 in zip(short, longer):
        d1 = {k: v for k, v in r1.asDict().items() if k not in labels}
        d2 = {k: v for k, v in r2.asDict().items() if k not in labels}
        assert d1 == d2
    assert short[-1].target_price_1 is None and longer[79].target_price_1 is not None


def test_laws(spark):
    prices = [round(random.Random(9).uniform(1, 2), 2) for _ in range(10)] + _random_prices(300, 5)
    df = add_all_features(series_frame(spark, prices))
    bad = df.where(
        (F.col("rsi_14") < 0) | (F.col("rsi_14") > 100) | F.col("rsi_14").isNull()
        | (F.col("bb_lower_24") > F.col("bb_middle_24") + 1e-9) | (F.col("bb_middle_24") > F.col("bb_upper_24") + 1e-9)
    ).count()
    assert bad == 0


def test_tie_break_columns(spark):
    t = T0
    rows = [("s", t, 2, 20.0), ("s", t, 1, 10.0), ("s", t + dt.timedelta(minutes=1), 3, 30.0)]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, trade_id long, price double")
    s = Series(("symbol",), ("timestamp", "trade_id"), "price")
    out = add_momentum(df, [1], s).orderBy("timestamp", "trade_id").collect()
    assert [r.momentum_1 for r in out] == [None, 100.0, 50.0]


def test_custom_preset_names(spark):
    p = Preset(sma=(2,), ema=(2,), bollinger_n=3, rsi_n=3, macd_fast=2, macd_slow=3, macd_signal=2,
               volatility_n=3, momentum=(1,), horizons=(2,))
    df = add_all_features(series_frame(spark, PRICES), preset=p)
    assert df.columns[-3:] == ["target_price_2", "target_pct_change_2", "target_direction_2"]
    assert "ema_3" in df.columns and "sma_3" in df.columns
