"""Volatility regimes against a search without short cuts."""

import datetime as dt
import math
import time

import numpy as np
import pytest
from helpers import T0

from tickwise.operators.regimes import regime_ends, volatility_regimes


def all_cuts(changes, least):
    """Cost, number of regimes and ends of the best cut, trying every start for every end."""
    n, best = len(changes), {0: (0.0, 0, ())}
    for end in range(least, n + 1):
        tried = []
        for start in range(end - least + 1):
            if start in best:
                cost, count, ends = best[start]
                mean = math.fsum(c * c for c in changes[start:end]) / (end - start)
                cost += (end - start) * math.log(mean + 1e-6) + 3 * math.log(n)
                tried.append((cost, count + 1, (*ends, end)))
        lowest = min(tried)[0]
        best[end] = min((t for t in tried if t[0] <= lowest + 1e-7), key=lambda t: t[1:])
    return best[n]


@pytest.mark.parametrize("least", [4, 15])
def test_regimes_equal_a_search_over_all_cuts(least):
    rng = np.random.default_rng(least)
    for _ in range(12):
        spreads = rng.choice([0.0, 0.01, 0.1, 2.0, 50.0], rng.integers(1, 7))
        changes = np.concatenate([rng.normal(0, s, rng.integers(5, 45)) for s in spreads])
        if len(changes) < least:
            continue
        expected = list(all_cuts(changes.tolist(), least)[2])
        assert regime_ends(changes, least) == expected
        assert regime_ends(changes, least, pairs=50) == expected


def test_regimes_of_bars(spark):
    rng = np.random.default_rng(2)
    prices = 100 * np.cumprod(1 + np.concatenate([rng.normal(0, 1e-4, 200), rng.normal(0, 1e-2, 100)]))
    minute = dt.timedelta(minutes=1)
    rows = [("a", T0 + i * minute, float(p)) for i, p in enumerate(prices)] + [("b", T0 + i * minute, 1.0) for i in range(61)]
    rows += [("short", T0 + i * minute, 1.0 + i) for i in range(60)] + [("a", T0 - minute, 0.0), ("a", T0 - 2 * minute, None)]
    df = spark.createDataFrame(rows, "symbol string, window_start timestamp, price double")
    got = {(r.symbol, r.regime): r for r in volatility_regimes(df).collect()}
    assert sorted(got) == [("a", 1), ("a", 2), ("b", 1)]
    calm, wild = got["a", 1], got["a", 2]
    assert calm.first_bar == T0 + minute and wild.last_bar == T0 + 299 * minute and wild.first_bar == calm.last_bar + minute
    assert calm.bars + wild.bars == 299 and abs(calm.bars - 199) <= 3 and calm.volatility < 0.02 < 0.5 < wild.volatility
    assert (got["b", 1].bars, got["b", 1].volatility) == (60, 0.0)
    assert volatility_regimes(df.limit(0)).count() == 0


def test_long_steady_series_takes_little_time():
    changes = np.random.default_rng(8).normal(0, 0.1, 40_000)
    began = time.process_time()
    assert regime_ends(changes) == [40_000]
    assert time.process_time() - began < 8  # trying every start for every end takes far longer
