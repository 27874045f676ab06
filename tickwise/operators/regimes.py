"""Calm and wild stretches of a price series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

FLOOR = 1e-6
TIE = 1e-7
#: Pairs of a start and an end that are compared at once.
PAIRS = 2_000_000


def regime_ends(changes: np.ndarray, least: int = 60, toll: float = 3.0, pairs: int = PAIRS) -> list[int]:
    """Cut a series into regimes of at least ``least`` values at the lowest total cost; gives the end of each.

    A regime of m values with mean square v costs ``m ln(v + FLOOR) + toll ln(n)``. Of equally
    cheap cuts the one with fewer regimes counts, then the one with earlier breaks. The best cut up
    to each end builds on those up to earlier ones. A start that is no better than breaking at a
    later place is given up as soon as a regime can begin there. Of the others, only those close to
    the best one are tried for each end.
    """
    n = len(changes)
    if n < least:
        return []
    squares = np.concatenate([[0], np.cumsum(np.square(changes, dtype=np.longdouble))])  # calm after wild needs the digits

    def price(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = np.maximum(end - start, 1)
        return length * np.log((squares[end] - squares[start]).astype(float) / length + FLOOR)

    cost, regimes, begin = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    until = np.full(n + 1, n)  # the last end that a start is tried for
    starts, at, new = np.zeros(1, np.int64), least, least
    while at <= n:
        starts = starts[until[starts] >= at]
        ends = np.arange(at, min(at + least, n + 1))
        # a regime costs no less than its two parts, so a start too far behind the best one here stays behind at all these ends
        first = cost[starts] + price(starts, np.array([at]))
        lead = starts[first.argmin()]
        most = np.max(cost[lead] + price(lead, ends[1:]) - price(ends[:1], ends[1:]), initial=first.min())
        close = first <= most + 2 * TIE
        behind, behind_by = starts[~close], first[~close]
        ends = ends[: max(1, pairs // (least + int(close.sum())))]
        fresh = np.arange(new, ends[-1] - least + 1)
        tried, starts = np.append(starts[close], fresh), np.append(starts, fresh)
        at, new = ends[-1] + 1, max(new, ends[-1] - least + 1)
        long_enough = ends - tried[:, None] >= least
        total = np.where(long_enough, cost[tried, None] + price(tried[:, None], ends), np.inf)
        tied = total <= total.min(axis=0) + TIE
        chosen = np.where(tied, regimes[tried, None], n + 1).argmin(axis=0)
        cost[ends] = total[chosen, np.arange(len(ends))] + toll * np.log(n)
        regimes[ends], begin[ends] = regimes[tried[chosen]] + 1, tried[chosen]
        worse = (total >= cost[ends] - TIE) & long_enough
        beaten = worse.any(axis=1)
        until[tried[beaten]] = np.minimum(until[tried[beaten]], ends[worse[beaten].argmax(axis=1)] + least - 1)
        beaten = behind[behind_by >= cost[ends[0]] - TIE]
        until[beaten] = np.minimum(until[beaten], ends[0] + least - 1)
    found = [n]
    while begin[found[-1]]:
        found.append(int(begin[found[-1]]))
    return found[::-1]


def volatility_regimes(bars: DataFrame, least: int = 60) -> DataFrame:
    """Each symbol's bars in consecutive regimes of like volatility, the root mean square of the percentage changes.

    Bars without a price above 0 are ignored, gaps are not filled, and symbols with fewer than
    ``least`` changes give no rows. A symbol's series is one group: it grows with time, not with trading.
    """
    def split(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("window_start")
        prices, times = part["price"].to_numpy(), part["window_start"].to_numpy()
        changes = np.diff(prices) / prices[:-1] * 100
        ends = np.array(regime_ends(changes, least), np.int64)
        firsts = np.append(0, ends)[:-1] if len(ends) else ends
        return pd.DataFrame({
            "symbol": part["symbol"].iloc[0], "regime": np.arange(1, len(ends) + 1, dtype=np.int32),
            "first_bar": times[firsts + 1], "last_bar": times[ends], "bars": ends - firsts,
            "volatility": [float(np.sqrt(np.mean(changes[i:j] ** 2))) for i, j in zip(firsts, ends)]})

    schema = "symbol string, regime int, first_bar timestamp, last_bar timestamp, bars long, volatility double"
    return bars.where("price > 0").select("symbol", "window_start", "price").groupBy("symbol").applyInPandas(split, schema)
