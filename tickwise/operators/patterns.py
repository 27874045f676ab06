"""Earlier stretches of a price series that looked like a given one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TIE = 1e-9


def nearest_earlier(closes: np.ndarray, length: int, rows: int = 512) -> Iterator[tuple[int, int, float]]:
    """For each stretch of ``length`` closes, the most alike earlier one that shares no close with it.

    Gives the positions of both stretches' last closes and their Pearson correlation; of equally
    alike ones the latest counts. Stretches are compared ``rows`` at a time as products of matrices.
    """
    if len(closes) < 2 * length:
        return
    stretches = np.lib.stride_tricks.sliding_window_view(closes, length)
    moves = np.flatnonzero(stretches.max(axis=1) > stretches.min(axis=1))
    centred = stretches[moves] - stretches[moves].mean(axis=1, keepdims=True)
    centred /= np.abs(centred).max(axis=1, keepdims=True)
    unit = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    for first in range(0, len(moves), rows):
        block = moves[first:first + rows]
        earlier = np.searchsorted(moves, block - length, side="right")  # how many end before each begins
        if not earlier[-1]:
            continue
        alike = unit[first:first + rows] @ unit[:earlier[-1]].T
        alike[np.arange(earlier[-1]) >= earlier[:, None]] = -np.inf
        best = alike.max(axis=1, keepdims=True)
        latest = earlier[-1] - 1 - np.argmax((alike > best - TIE)[:, ::-1], axis=1)
        for i in np.flatnonzero(earlier):
            yield block[i] + length - 1, moves[latest[i]] + length - 1, alike[i, latest[i]]


def repeated_patterns(candles: DataFrame, length: int = 24) -> DataFrame:
    """Each stretch of ``length`` closes beside the earlier one most like it, and the price change after that one.

    Candles whose close is not above 0 are left out, and gaps are not filled. A symbol's series is
    one group: it grows with time, not with trading.
    """
    def search(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("open_time")
        closes, times = part["close"].to_numpy(), part["open_time"].to_numpy()
        found = [(part["symbol"].iloc[0], times[i], times[j], r, (closes[j + 1] - closes[j]) / closes[j] * 100)
                 for i, j, r in nearest_earlier(closes, length)]
        return pd.DataFrame(found, columns=["symbol", "open_time", "match_open_time", "similarity", "next_pct_change"])

    schema = "symbol string, open_time long, match_open_time long, similarity double, next_pct_change double"
    return candles.where("close > 0").select("symbol", "open_time", "close").groupBy("symbol").applyInPandas(search, schema)
