"""The blocked EMA scan equals the plain sequential recurrence."""

import datetime as dt
import math
import random

import pytest

from tickwise.operators.ema import add_ema, block_length


def sequential(xs, n):
    a = 2.0 / (n + 1)
    out, total, count, value, broken = [], 0.0, 0, None, False
    for i, x in enumerate(xs, start=1):
        if i <= n:
            if x is not None:
                total += x
                count += 1
            value = total / count if count else None
        elif broken or x is None or value is None:
            broken, value = True, None
        else:
            value = a * x + (1 - a) * value
        out.append(value)
    return out


def test_block_length_bounds():
    for n in (2, 3, 9, 72, 1000):
        r = 1 - 2 / (n + 1)
        length = block_length(n)
        assert r ** -(length - 1) < 1e151
        assert r ** length < 1e-149
    assert block_length(1) == 0


@pytest.mark.parametrize("seed", [11, 12])
def test_long_series_with_nulls(spark, seed):
    rng = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    series = {
        "a": [rng.uniform(1, 100) for _ in range(2500)],
        "b": [None, None] + [rng.uniform(0.001, 0.002) for _ in range(1800)],
        "c": [rng.uniform(1e3, 1e5) for _ in range(1500)],
        "d": [None] * 10,
    }
    series["a"][2100] = None
    rows = [(k, t0 + dt.timedelta(minutes=i), x) for k, xs in series.items() for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double").repartition(5)
    periods = [1, 2, 3, 9, 72, 500]
    got = add_ema(df, periods).orderBy("symbol", "timestamp").collect()
    worst = 0.0
    for key, xs in series.items():
        mine = [r for r in got if r.symbol == key]
        for n in periods:
            for r, e in zip(mine, sequential(xs, n)):
                v = r[f"ema_{n}"]
                assert (v is None) == (e is None), (key, n, r.timestamp)
                if e is not None:
                    worst = max(worst, abs(v - e) / max(abs(e), 1e-300))
    assert worst < 1e-12


def test_zero_and_negative_values(spark):
    xs = [0.0, -5.0, 3.0, 0.0, 0.0, 10.0] * 200
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("z", t0 + dt.timedelta(hours=i), x) for i, x in enumerate(xs)],
                               "symbol string, timestamp timestamp, price double")
    got = [r.ema_3 for r in add_ema(df, [3]).orderBy("timestamp").collect()]
    for v, e in zip(got, sequential(xs, 3)):
        assert math.isclose(v, e, rel_tol=1e-9, abs_tol=1e-9)
