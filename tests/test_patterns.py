"""The nearest earlier stretch of prices equals a search over all pairs."""

import random

import numpy as np
import pytest

from tickwise.operators.patterns import nearest_earlier, repeated_patterns


def direct(closes, length):
    found = {}
    starts = [i for i in range(len(closes) - length + 1) if len(set(closes[i:i + length])) > 1]
    for i in starts:
        alike = {j: np.corrcoef(closes[i:i + length], closes[j:j + length])[0, 1] for j in starts if j + length <= i}
        if alike:
            match = max(j for j, r in alike.items() if r > max(alike.values()) - 1e-9)
            found[i + length - 1] = (match + length - 1, alike[match])
    return found


@pytest.mark.parametrize("kind", ["walk", "repeats", "flat"])
def test_nearest_earlier_equals_all_pairs(kind):
    rng = random.Random(4)
    closes = [100.0 + rng.gauss(0, 1) for _ in range(90)]
    if kind == "repeats":
        closes = [2 * c for c in closes[:15]] * 6
    if kind == "flat":
        closes[20:50] = [7.0] * 30
    for rows in (7, 512):
        got = {i: (j, r) for i, j, r in nearest_earlier(np.array(closes), 6, rows)}
        expected = direct(closes, 6)
        assert {i: j for i, (j, _) in got.items()} == {i: j for i, (j, _) in expected.items()}
        assert all(abs(r - expected[i][1]) < 1e-9 for i, (_, r) in got.items())


def test_the_price_after_the_match(spark):
    closes = [1.0, 2.0, 4.0, 5.0, 3.0, 6.0]
    rows = [("a", t, c) for t, c in enumerate(closes)] + [("a", 50, None), ("a", 51, 0.0), ("b", 1, 1.0)]
    df = spark.createDataFrame(rows, "symbol string, open_time long, close double")
    got = {r.open_time: (r.match_open_time, r.next_pct_change) for r in repeated_patterns(df, 2).collect()}
    assert got == {3: (1, 100.0), 4: (2, 25.0), 5: (3, -40.0)}
    assert repeated_patterns(df.limit(0)).count() == 0
