"""Labels by what a price does first: rise by a set share, fall by it, or neither in time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import shared_dir

DAY_US = 86_400_000_000
TOLERANCE = 1e-9


def first_crossing(prices: np.ndarray, width: float, up: bool) -> np.ndarray:
    """For each price, the position of the first later one at least ``width`` percent above (or below) it.

    Without one, the number of prices. Extremes over stretches of 1, 2, 4, ... prices let
    each search skip ahead, so it takes a logarithmic number of steps.
    """
    n = len(prices)
    best, worst = (np.maximum, -np.inf) if up else (np.minimum, np.inf)
    levels = [np.append(prices, worst)]
    while 2 ** len(levels) <= n:
        last, step = levels[-1], 2 ** (len(levels) - 1)
        levels.append(best(last, np.append(last[step:], np.full(step, worst))))
    at = np.arange(1, n + 1)
    for level in reversed(range(len(levels))):
        change = (levels[level][np.minimum(at, n)] - prices) / prices * 100
        reached = change >= width - TOLERANCE if up else change <= TOLERANCE - width
        at = np.where(reached, at, at + 2**level)
    return np.minimum(at, n)


def triple_barrier_labels(bars: DataFrame, width: float = 1.0, horizon_ms: int = 14_400_000, block_days: int = 30) -> DataFrame:
    """Label each bar 1 or -1 by whether its price first rises or falls by ``width`` percent.

    Only later bars of its symbol that start within the horizon count. A bar without such a
    change is labelled 0, or null while the newest bar of all symbols is less than the
    horizon ahead. Bars without a price above 0 are ignored.

    A symbol's history is cut into blocks of ``block_days``, each with the bars that follow
    it within the horizon, so no task needs a whole history.
    """
    horizon, block = horizon_ms * 1000, max(block_days * DAY_US, horizon_ms * 1000)
    shared_dir(bars.sparkSession)
    at = F.unix_micros("window_start")
    rows = bars.where("price > 0").select("symbol", at.alias("at"), "price").checkpoint()
    own = F.floor(F.col("at") / F.lit(block))
    follows = F.when(F.col("at") - own * F.lit(block) <= F.lit(horizon), own - 1)
    blocks = rows.select("*", own.alias("own"), F.explode(F.array_compact(F.array(own, follows))).alias("block"))

    def label(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at", ignore_index=True)
        prices, starts = part["price"].to_numpy(), part["at"].to_numpy()
        rise, fall = first_crossing(prices, width, True), first_crossing(prices, width, False)
        hit = np.minimum(np.minimum(rise, fall), len(part) - 1)
        decided = (np.minimum(rise, fall) < len(part)) & (starts[hit] - starts <= horizon)
        part["side"] = np.where(decided, np.where(rise < fall, 1, -1), 0).astype("int32")
        part["hit"] = starts[hit]
        part["change"] = (prices[hit] - prices) / prices * 100
        return part.loc[part["own"] == part["block"], ["symbol", "at", "price", "side", "hit", "change"]]

    schema = "symbol string, at long, price double, side int, hit long, change double"
    found = blocks.groupBy("symbol", "block").applyInPandas(label, schema)
    newest = rows.agg(F.max("at").alias("newest"))
    decided = F.col("side") != 0
    return found.crossJoin(F.broadcast(newest)).select(  # the one row of an aggregate
        "symbol", F.timestamp_micros("at").alias("window_start"), "price",
        F.when(decided | (F.col("at") + F.lit(horizon) <= F.col("newest")), F.col("side")).alias("label"),
        F.when(decided, F.timestamp_micros("hit")).alias("hit_start"),
        F.when(decided, F.col("change")).alias("hit_pct_change"))
