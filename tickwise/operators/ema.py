"""Exponential moving average as an exact, JVM-side blocked scan.

Definition, per key in time order, with x[i] the i-th value and a = 2 / (n + 1):

* for i <= n, ema[i] is the mean of the non-null values among rows 1..i;
* for i > n,  ema[i] = a * x[i] + (1 - a) * ema[i - 1];
* a null value after the warm-up makes that row and every later row null.

Unrolled, with r = 1 - a and k = i - n the step after warm-up,
``ema[i] = r^k * ema[n] + sum_{j=n+1..i} a * x[j] * r^(i-j)``. Evaluating that sum
with one global power of r overflows, so the steps after warm-up are cut into blocks
of L rows, with L chosen so that r^-(L-1) stays below e^345. Inside a block the sum is
a running window sum of ``a * x[j] * r^-(offset)``, rescaled by ``r^offset``. A block
starts from the value at the end of the previous block. That value is that block's own
partial sum, because everything older is scaled by r^L <= e^-345 (about 1e-150),
far below double precision. The result is the recurrence to rounding error, for
series of any length, with no Python and no per-row state.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EXP_LIMIT = 345.0


def block_length(n: int) -> int:
    """Rows per block for period ``n`` (0 means a = 1: the average is the value itself)."""
    r = 1.0 - 2.0 / (n + 1)
    if r <= 0.0:
        return 0
    return max(1, int(_EXP_LIMIT // -math.log(r)))


def _series_windows(keys, order):
    w = Window.partitionBy(*keys).orderBy(*order)
    return w, w.rowsBetween(Window.unboundedPreceding, 0)


def ema_layers(periods, keys, order, value: str, prefix: str = "ema_") -> list[dict[str, Column]]:
    """The EMA as dependency layers of columns shared by all ``periods``.

    1. row number, expanding mean and running null count (the series window);
    2. each period's seed ema[n] and null count at row n (one struct), carried forward
       on the same window;
    3. each period's block-local partial sum (one window per period, keyed by block);
    4. each period's value at the end of the previous block, carried forward;
    5. the final ``ema_{n}`` columns.
    Scratch columns start with ``_ema``.
    """
    if any(n < 1 for n in periods):
        raise ValueError("EMA period must be at least 1")
    w, cum = _series_windows(keys, order)
    x = F.col(value)
    i = F.col("_ema_i")
    one = {
        "_ema_i": F.row_number().over(w),
        "_ema_warm": F.avg(x).over(cum),
        "_ema_nulls": F.count(F.when(x.isNull(), F.lit(1))).over(cum),
    }
    two, three, four, five = {}, {}, {}, {}
    for n in periods:
        tag = f"_ema{n}"
        two[f"{tag}_at_n"] = F.first(
            F.when(i == n, F.struct(F.col("_ema_warm").alias("seed"), F.col("_ema_nulls").alias("nulls"))),
            ignorenulls=True,
        ).over(cum)
        a = 2.0 / (n + 1)
        r = 1.0 - a
        length = block_length(n)
        if length == 0:
            after = x
        else:
            k = i - F.lit(n)
            blk = F.floor((k - 1) / F.lit(length))
            two[f"{tag}_blk"] = F.when(k >= 1, blk)
            two[f"{tag}_off"] = F.when(k >= 1, (k - 1) - blk * F.lit(length))
            blk_c, off_c = F.col(f"{tag}_blk"), F.col(f"{tag}_off")
            in_block = Window.partitionBy(*keys, blk_c).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
            term = F.when(blk_c.isNotNull(), F.lit(a) * x * F.pow(F.lit(r), -off_c))
            seed_part = F.when(blk_c == 0, F.pow(F.lit(r), k) * F.col(f"{tag}_at_n.seed")).otherwise(F.lit(0.0))
            three[f"{tag}_part"] = F.when(
                blk_c.isNotNull(), F.pow(F.lit(r), off_c) * F.sum(term).over(in_block) + seed_part
            )
            # value at the end of the previous (full) block: its partial at offset L-1
            four[f"{tag}_start"] = F.when(
                blk_c > 0,
                F.last(F.when(off_c == F.lit(length - 1), F.col(f"{tag}_part")), ignorenulls=True).over(
                    w.rowsBetween(Window.unboundedPreceding, -1)),
            )
            after = F.col(f"{tag}_part") + F.when(
                blk_c > 0, F.pow(F.lit(r), off_c + 1) * F.col(f"{tag}_start")
            ).otherwise(F.lit(0.0))
        broken = (F.col("_ema_nulls") - F.col(f"{tag}_at_n.nulls") > 0) | F.col(f"{tag}_at_n.seed").isNull()
        five[f"{prefix}{n}"] = F.when(i <= n, F.col("_ema_warm")).when(broken, F.lit(None).cast("double")).otherwise(after)
    return [one, two, three, four, five]


def apply_layers(df: DataFrame, layers) -> DataFrame:
    for layer in layers:
        if layer:
            df = df.withColumns(layer)
    return df


def add_ema(df: DataFrame, periods, keys=("symbol",), order=("timestamp",), value: str = "price",
            prefix: str = "ema_") -> DataFrame:
    """Append ``ema_{n}`` for each period in ``periods``."""
    out = apply_layers(df, ema_layers(list(periods), list(keys), list(order), value, prefix))
    return out.drop(*[c for c in out.columns if c.startswith("_ema")])
