"""The indicator preset for long series: one symbol's history spread over many tasks.

Per-symbol windows put a symbol's whole history in one task. For a few symbols with
years of one-minute bars that is a handful of busy tasks on a large cluster. This path
cuts every series into blocks of ``rows_per_block`` consecutive rows and works on
(symbol, block) partitions:

1. **Row index.** Rows are numbered per symbol without a per-symbol sort: counts per
   (symbol, time bucket) are scanned over the small bucket table to give each
   bucket's first row number, and rows are numbered within their bucket.
2. **EMA.** Inside a block, each period runs the blocked closed form of
   :mod:`tickwise.operators.ema` from a zero start. The value a block hands to the
   next is the EMA at its last row, which depends only on that block once the block is
   at least twice the period's sub-block length (older terms are scaled by at most
   e^-345). These carries form a table with one row per block, joined back by
   (symbol, block + 1).
3. **Bounded windows.** Rows within ``lookback`` rows of a block's end are copied into
   the next block as a halo, and the first ``lookahead`` rows into the previous one.
   Every trailing frame, lag and lead is then computed per (symbol, block), and only the
   block's own rows are kept.

The results equal the per-symbol preset (EMA to rounding error).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.calendar import calendar_columns
from tickwise.operators.ema import block_length
from tickwise.operators.indicators import (
    Preset,
    Series,
    bollinger_columns,
    momentum_columns,
    price_change,
    rsi_column,
    sma_columns,
    target_columns,
    volatility_columns,
)

DEFAULT_ROWS_PER_BLOCK = 32_768


def min_rows_per_block(preset: Preset) -> int:
    """Smallest block that lets every EMA carry depend on its own block only."""
    periods = list(preset.ema) + [preset.macd_fast, preset.macd_slow]
    return max(2 * block_length(n) + n + 2 for n in periods)


def lookback_rows(preset: Preset) -> int:
    """Rows before a row that any trailing frame or lag of the preset reaches."""
    return max(max(preset.sma), preset.macd_slow, preset.bollinger_n, preset.rsi_n + 1, preset.volatility_n,
               max(preset.momentum) + 1, preset.macd_signal) - 1


def _spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` dealt over ``tasks`` partitions by its keys; left to Spark without a number."""
    return df.repartition(tasks, *keys) if tasks else df


def with_row_index(df: DataFrame, keys, order, bucket: str = "1 day", tasks: int | None = None) -> DataFrame:
    """Add ``_i``, the 1-based position of each row in its key's order.

    ``order`` starts with the time column; further columns break ties.

    Rows are counted per (key, time bucket); the bucket table (one row per key and
    bucket) is scanned per key to get each bucket's offset, and rows are numbered
    inside their bucket. Rows without a time come first.
    """
    seconds = _interval_seconds(bucket)
    tb = F.coalesce(F.floor(F.unix_micros(F.col(order[0])) / F.lit(seconds * 1_000_000)), F.lit(-(2**62)))
    d = df.withColumn("_tb", tb)
    counts = d.groupBy(*keys, "_tb").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(
        F.sum("_n").over(Window.partitionBy(*keys).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = counts.select(*keys, "_tb", before.alias("_before"))
    numbered = _spread(d, tasks, *keys, "_tb").withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_tb").orderBy(*order)))
    out = numbered.join(offsets, [*keys, "_tb"])
    return out.withColumn("_i", (F.col("_before") + F.col("_rn")).cast("long")).drop("_tb", "_rn", "_before")


def _interval_seconds(text: str) -> int:
    value, unit = text.split()
    unit = unit.rstrip("s").lower()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(value) * scale


def _ema_block_columns(n: int, keys, value: str):
    """Block-local EMA pieces for period ``n``: (layer of sub-block ids, layer of
    partials, layer of within-block carries, local value, final value given the
    carried-in value column)."""
    x = F.col(value)
    i, q, u = F.col("_i"), F.col("_q"), F.col("_u")
    a = 2.0 / (n + 1)
    r = 1.0 - a
    tag = f"_le{n}"
    length = block_length(n)
    in_q = Window.partitionBy(*keys, "_q").orderBy("_i")
    ids, parts, carries = {}, {}, {}
    if length == 0:
        local = x
        return ids, parts, carries, local, (lambda carried: x)
    base = F.when(q == 0, F.lit(n)).otherwise(F.lit(0))
    post = i > F.lit(n)
    s = F.floor((u - base) / F.lit(length))
    ids[f"{tag}_s"] = F.when(post, s)
    ids[f"{tag}_off"] = F.when(post, (u - base) - s * F.lit(length))
    s_c, off_c = F.col(f"{tag}_s"), F.col(f"{tag}_off")
    sub = Window.partitionBy(*keys, "_q", s_c).orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    term = F.when(s_c.isNotNull(), F.lit(a) * x * F.pow(F.lit(r), -off_c))
    seed_part = F.when((q == 0) & (s_c == 0), F.pow(F.lit(r), i - F.lit(n)) * F.col("_le_warm_at_n")[str(n)]).otherwise(
        F.lit(0.0))
    parts[f"{tag}_p"] = F.when(s_c.isNotNull(), F.pow(F.lit(r), off_c) * F.sum(term).over(sub) + seed_part)
    carries[f"{tag}_in"] = F.when(
        s_c > 0,
        F.last(F.when(off_c == F.lit(length - 1), F.col(f"{tag}_p")), ignorenulls=True).over(
            in_q.rowsBetween(Window.unboundedPreceding, -1)),
    )
    local = F.col(f"{tag}_p") + F.when(s_c > 0, F.pow(F.lit(r), off_c + 1) * F.col(f"{tag}_in")).otherwise(F.lit(0.0))

    def final(carried: Column) -> Column:
        from_previous = F.when((s_c == 0) & (q > 0), F.pow(F.lit(r), off_c + 1) * carried).otherwise(F.lit(0.0))
        return F.col(f"{tag}_local") + from_previous

    return ids, parts, carries, local, final


def add_ema_long(df: DataFrame, periods, keys, value: str, rows_per_block: int, tasks: int | None = None) -> DataFrame:
    """``ema_{n}`` per period over (key, row block) partitions; needs ``_i``."""
    keys = list(keys)
    x = F.col(value)
    i = F.col("_i")
    d = df.withColumns({
        "_q": F.floor((i - 1) / F.lit(rows_per_block)),
        "_u": (i - 1) - F.floor((i - 1) / F.lit(rows_per_block)) * F.lit(rows_per_block),
    })
    d = _spread(d, tasks, *keys, "_q")
    in_q = Window.partitionBy(*keys, "_q").orderBy("_i")
    cum = in_q.rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns({
        "_le_warm": F.when(F.col("_q") == 0, F.avg(x).over(cum)),
    })
    warm_at = F.create_map(*[v for n in periods for v in (F.lit(str(n)), F.first(
        F.when(i == n, F.col("_le_warm")), ignorenulls=True).over(cum))])
    d = d.withColumn("_le_warm_at_n", warm_at)
    layers = [{}, {}, {}, {}]
    finals = {}
    for n in periods:
        ids, parts, carries, local, final = _ema_block_columns(n, keys, value)
        layers[0].update(ids)
        layers[1].update(parts)
        layers[2].update(carries)
        layers[3][f"_le{n}_local"] = local
        finals[n] = final
    for layer in layers:
        if layer:
            d = d.withColumns(layer)
    # One row per block: its EMA at the last row (handed to the next block), whether it
    # holds a null after warm-up, and the seed's nullness. Scanned per key over blocks and
    # joined back by (key, block), so rows never regroup by key alone.
    null_after = {n: F.count(F.when(x.isNull() & (i > n), F.lit(1))).over(cum) for n in periods}
    d = d.withColumns({f"_le{n}_nulls": c for n, c in null_after.items()})
    blocks = d.groupBy(*keys, "_q").agg(*[
        agg for n in periods for agg in (
            F.max_by(F.col(f"_le{n}_local"), i).alias(f"_le{n}_end"),
            F.max(F.col(f"_le{n}_nulls") > 0).alias(f"_le{n}_has_null"),
            F.max(F.when(i == n, F.col("_le_warm_at_n")[str(n)].isNull())).alias(f"_le{n}_sn"),
        )
    ])
    over_blocks = Window.partitionBy(*keys).orderBy("_q")
    carry = blocks.select(*keys, "_q", *[
        c for n in periods for c in (
            F.lag(f"_le{n}_end").over(over_blocks).alias(f"_le{n}_in_q"),
            F.coalesce(F.max(f"_le{n}_has_null").over(over_blocks.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(False)).alias(f"_le{n}_prior_null"),
            F.max(f"_le{n}_sn").over(Window.partitionBy(*keys)).alias(f"_le{n}_seed_null"),
        )
    ])
    d = d.join(carry, [*keys, "_q"])
    out = {}
    for n in periods:
        broken = (F.coalesce(F.col(f"_le{n}_seed_null"), F.lit(True)) | F.col(f"_le{n}_prior_null")
                  | (F.col(f"_le{n}_nulls") > 0))
        out[f"ema_{n}"] = (F.when(i <= n, F.col("_le_warm")).when(broken, F.lit(None).cast("double"))
                           .otherwise(finals[n](F.col(f"_le{n}_in_q"))))
    d = d.withColumns(out)
    return d.drop(*[c for c in d.columns if c.startswith("_le")])


def add_all_features_long(df: DataFrame, series: Series = Series(), preset: Preset = Preset(),
                          labels: bool = True, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, bucket: str = "1 day",
                          tasks: int | None = None) -> DataFrame:
    """The same columns as :func:`tickwise.operators.indicators.add_all_features`,
    computed over (key, row block) partitions instead of one partition per key.

    ``series.order`` starts with the time column; further columns break ties. A row takes a few
    kilobytes in the window stages, so ``tasks`` should grow with the number of rows.
    """
    time_column = series.order[0]
    minimum = min_rows_per_block(preset)
    if rows_per_block < minimum:
        raise ValueError(f"rows_per_block must be at least {minimum} for this preset")
    keys = list(series.keys)
    ema_periods = list(dict.fromkeys(list(preset.ema) + [preset.macd_fast, preset.macd_slow]))
    indexed = with_row_index(df, keys, series.order, bucket, tasks)
    with_ema = add_ema_long(indexed, ema_periods, keys, series.value, rows_per_block, tasks)
    with_ema = with_ema.withColumn("macd_line", F.col(f"ema_{preset.macd_fast}") - F.col(f"ema_{preset.macd_slow}"))
    before = lookback_rows(preset)
    after = max(preset.horizons) if labels else 0
    u = F.col("_u")
    q = F.col("_q")
    copies = F.array(
        F.struct(q.alias("_t"), F.lit(True).alias("_home")),
        F.when(u >= F.lit(rows_per_block - before), F.struct((q + 1).alias("_t"), F.lit(False).alias("_home"))),
        F.when((u < F.lit(after)) & (q > 0), F.struct((q - 1).alias("_t"), F.lit(False).alias("_home"))),
    )
    spread = with_ema.withColumn("_c", F.explode(F.filter(copies, lambda c: c.isNotNull()))).select(
        "*", F.col("_c._t").alias("_t"), F.col("_c._home").alias("_home")).drop("_c")
    spread = _spread(spread, tasks, *keys, "_t")
    s = Series(tuple(keys) + ("_t",), ("_i",), series.value)
    first = {}
    first.update(calendar_columns(F.col(time_column)))
    first.update(sma_columns(s, list(dict.fromkeys(list(preset.sma) + [preset.macd_slow]))))
    first.update(bollinger_columns(s, preset.bollinger_n, preset.bollinger_k))
    first["_rsi_d"] = price_change(s)
    first.update(volatility_columns(s, preset.volatility_n))
    first.update(momentum_columns(s, preset.momentum))
    first["macd_signal"] = F.avg("macd_line").over(s.trailing(preset.macd_signal))
    if labels:
        first.update(target_columns(s, preset.horizons))
    out = spread.withColumns(first)
    out = out.withColumn(f"rsi_{preset.rsi_n}", rsi_column(s, preset.rsi_n))
    out = out.withColumn("macd_histogram", F.col("macd_line") - F.col("macd_signal"))
    out = out.where(F.col("_home"))
    return out.select(*df.columns, *preset.feature_names(labels))
