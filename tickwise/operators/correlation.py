"""Which series move together: correlations of all pairs, in blocks of symbols."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import shared_dir

SYMBOLS_PER_BLOCK = 64


def candle_changes(candles: DataFrame, interval_ms: int = 14_400_000) -> DataFrame:
    """Percentage change of each close against the candle exactly one interval earlier."""
    w = Window.partitionBy("symbol").orderBy("open_time")
    before = F.when(F.lag("open_time").over(w) == F.col("open_time") - F.lit(interval_ms), F.lag("close").over(w))
    c = candles.select("symbol", "open_time", "close", before.alias("before")).where("close > 0 AND before > 0")
    return c.select("symbol", "open_time", ((F.col("close") - F.col("before")) / F.col("before") * 100).alias("change"))


def correlate(part: pd.DataFrame) -> pd.DataFrame:
    """Pearson's correlation of each pair between two blocks of symbols, over the times both have."""
    rows, _ = pd.factorize(part["open_time"])
    columns, names = pd.factorize(part["symbol"])
    values = np.full((rows.max() + 1, len(names)), np.nan)
    values[rows, columns] = part["change"]
    block = np.zeros(len(names), dtype=int)
    block[columns] = part["own"]
    first, second = part["x"].iloc[0], part["y"].iloc[0]
    found = []
    for i in np.flatnonzero(block == first):
        others = np.flatnonzero(block == second)
        others = others[others > i] if first == second else others
        there = ~np.isnan(values[:, i])
        y = values[there][:, others]
        both = ~np.isnan(y)
        x = np.where(both, values[there, i][:, None], np.nan)
        shared = both.sum(axis=0)
        keep = shared >= 2
        x, y, shared, others = x[:, keep], y[:, keep], shared[keep], others[keep]
        if not len(others):
            continue
        dx, dy = x - np.nanmean(x, axis=0), y - np.nanmean(y, axis=0)
        flat = np.minimum(np.nanmax(x, axis=0) - np.nanmin(x, axis=0), np.nanmax(y, axis=0) - np.nanmin(y, axis=0)) < 1e-9
        size = np.sqrt(np.nansum(dx * dx, axis=0)) * np.sqrt(np.nansum(dy * dy, axis=0))
        r = np.nansum(dx * dy, axis=0) / np.where(flat, 1, size)
        found += [(*sorted((names[i], names[j])), n, None if f else v) for j, n, v, f in zip(others, shared, r, flat)]
    return pd.DataFrame(found, columns=["symbol_a", "symbol_b", "shared", "correlation"])


def symbol_correlations(changes: DataFrame, symbols_per_block: int = SYMBOLS_PER_BLOCK) -> DataFrame:
    """One row per pair of symbols with at least two shared times; null where one of them hardly moves.

    Symbols are dealt into blocks, and each pair of blocks is one group, so no task holds all
    symbols. A group's size grows with the length of the history only.
    """
    shared_dir(changes.sparkSession)
    changes = changes.checkpoint()
    blocks = -(-changes.select("symbol").distinct().count() // symbols_per_block) or 1
    own = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = changes.withColumn("own", own).withColumn("other", other).withColumns(
        {"x": F.least("own", "other"), "y": F.greatest("own", "other")})
    schema = "symbol_a string, symbol_b string, shared long, correlation double"
    return rows.groupBy("x", "y").applyInPandas(correlate, schema)
