"""Per-key technical indicators over a time-ordered series, as window expressions.

Every indicator partitions by the key columns and orders by the time columns (plus
any tie-break columns). Periods count rows, not time: missing bars are not filled
and early rows use the partial frame. Spark re-aggregates each sliding frame from
its buffer, so an exact zero (RSI's flat-run test) is never lost to running-sum
residue. All expressions are built-ins, so one shuffle on the key feeds every window.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.calendar import calendar_columns
from tickwise.functions.numeric import pct_change, ratio_pct
from tickwise.operators.ema import add_ema, apply_layers, ema_layers


@dataclass(frozen=True)
class Series:
    """Which columns make a series: keys to partition by, order, and the value."""

    keys: tuple = ("symbol",)
    order: tuple = ("timestamp",)
    value: str = "price"

    def window(self):
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def trailing(self, n: int):
        return self.window().rowsBetween(-(n - 1), 0)

    @property
    def x(self) -> Column:
        return F.col(self.value)


def sma_columns(s: Series, periods) -> dict[str, Column]:
    """sma_n = mean of the non-null values among the last n rows."""
    return {f"sma_{n}": F.avg(s.x).over(s.trailing(n)) for n in periods}


def bollinger_columns(s: Series, n: int = 24, k: float = 2) -> dict[str, Column]:
    """Middle = trailing mean; upper/lower = middle +/- k sample standard deviations."""
    mid = F.avg(s.x).over(s.trailing(n))
    sd = F.stddev_samp(s.x).over(s.trailing(n))
    return {
        f"bb_middle_{n}": mid,
        f"bb_upper_{n}": mid + F.lit(float(k)) * sd,
        f"bb_lower_{n}": mid - F.lit(float(k)) * sd,
    }


def price_change(s: Series) -> Column:
    """x[i] - x[i-1], taken as 0 on the first row or when either value is null."""
    return F.coalesce(s.x - F.lag(s.x, 1).over(s.window()), F.lit(0.0))


def rsi_column(s: Series, n: int = 14, change: str = "_rsi_d") -> Column:
    """RSI from simple trailing means of gains and losses (not Wilder smoothing).

    Needs the ``change`` column from :func:`price_change`. Exactly 100 when the mean
    loss is 0, so it is never null and stays within [0, 100].
    """
    d = F.col(change)
    gain = F.avg(F.greatest(d, F.lit(0.0))).over(s.trailing(n))
    loss = F.avg(F.greatest(-d, F.lit(0.0))).over(s.trailing(n))
    return F.when(loss == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))


def volatility_columns(s: Series, n: int = 6) -> dict[str, Column]:
    """Sample standard deviation of the last n values, and as a percentage of x[i]."""
    vol = F.stddev_samp(s.x).over(s.trailing(n))
    return {f"volatility_{n}": vol, f"volatility_pct_{n}": ratio_pct(vol, s.x)}


def momentum_columns(s: Series, periods) -> dict[str, Column]:
    """momentum_k = (x[i] / x[i-k] - 1) * 100; null without a non-zero base."""
    return {
        f"momentum_{k}": (F.try_divide(s.x, F.lag(s.x, k).over(s.window())) - F.lit(1.0)) * F.lit(100.0)
        for k in periods
    }


def target_columns(s: Series, horizons) -> dict[str, Column]:
    """Forward labels: x[i+h], its percentage change and 1 when that change is > 0."""
    out = {}
    for h in horizons:
        nxt = F.lead(s.x, h).over(s.window())
        pct = pct_change(nxt, s.x)
        out[f"target_price_{h}"] = nxt
        out[f"target_pct_change_{h}"] = pct
        out[f"target_direction_{h}"] = F.when(pct > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
    return out


def add_sma(df: DataFrame, periods=(3, 6, 12, 24, 72), series: Series = Series()) -> DataFrame:
    return df.withColumns(sma_columns(series, periods))


def add_bollinger(df: DataFrame, n: int = 24, k: float = 2, series: Series = Series()) -> DataFrame:
    return df.withColumns(bollinger_columns(series, n, k))


def add_rsi(df: DataFrame, n: int = 14, series: Series = Series()) -> DataFrame:
    return df.withColumn("_rsi_d", price_change(series)).withColumn(f"rsi_{n}", rsi_column(series, n)).drop("_rsi_d")


def add_volatility(df: DataFrame, n: int = 6, series: Series = Series()) -> DataFrame:
    return df.withColumns(volatility_columns(series, n))


def add_momentum(df: DataFrame, periods=(1, 3, 6, 12), series: Series = Series()) -> DataFrame:
    return df.withColumns(momentum_columns(series, periods))


def add_targets(df: DataFrame, horizons=(1,), series: Series = Series()) -> DataFrame:
    return df.withColumns(target_columns(series, horizons))


def add_macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, series: Series = Series()) -> DataFrame:
    """ema_fast, ema_slow, macd_line = fast - slow, macd_signal = trailing simple mean of
    the line over ``signal`` rows, macd_histogram = line - signal."""
    periods = [p for p in dict.fromkeys([fast, slow]) if f"ema_{p}" not in df.columns]
    out = add_ema(df, periods, series.keys, series.order, series.value) if periods else df
    line = F.col(f"ema_{fast}") - F.col(f"ema_{slow}")
    out = out.withColumn("macd_line", line)
    return out.withColumn("macd_signal", F.avg("macd_line").over(series.trailing(signal))).withColumn(
        "macd_histogram", F.col("macd_line") - F.col("macd_signal")
    )


@dataclass(frozen=True)
class Preset:
    """Parameters of the full indicator preset (defaults tuned for 4-hour bars)."""

    sma: tuple = (3, 6, 12, 24, 72)
    ema: tuple = (3, 6, 12, 24, 72)
    bollinger_n: int = 24
    bollinger_k: float = 2
    rsi_n: int = 14
    macd_fast: int = 3
    macd_slow: int = 9
    macd_signal: int = 4
    volatility_n: int = 6
    momentum: tuple = (1, 3, 6, 12)
    horizons: tuple = field(default=(1,))

    def feature_names(self, labels: bool = True) -> list[str]:
        names = ["hour_of_day", "day_of_week", "day_of_month", "month", "is_weekend"]
        names += [f"sma_{n}" for n in self.sma] + [f"ema_{n}" for n in self.ema]
        b = self.bollinger_n
        names += [f"bb_middle_{b}", f"bb_upper_{b}", f"bb_lower_{b}", f"rsi_{self.rsi_n}"]
        names += [f"sma_{self.macd_slow}", f"ema_{self.macd_slow}", "macd_line", "macd_signal", "macd_histogram"]
        names += [f"volatility_{self.volatility_n}", f"volatility_pct_{self.volatility_n}"]
        names += [f"momentum_{k}" for k in self.momentum]
        if labels:
            for h in self.horizons:
                names += [f"target_price_{h}", f"target_pct_change_{h}", f"target_direction_{h}"]
        return names


def add_all_features(df: DataFrame, series: Series = Series(), time_column: str = "timestamp",
                     preset: Preset = Preset(), labels: bool = True) -> DataFrame:
    """Keep every input row and column, then add the preset's columns in order:
    calendar, SMAs, EMAs, Bollinger, RSI, the MACD slow-period SMA/EMA and lines,
    volatility, momentum and (when ``labels``) forward targets.

    Each period is computed once (the MACD reuses the EMAs), and expressions are
    grouped into one ``withColumns`` per dependency layer so Catalyst collapses
    them into a few window operators over a single shuffle on the keys.
    """
    s = series
    ema_periods = list(dict.fromkeys(list(preset.ema) + [preset.macd_fast, preset.macd_slow]))
    layers = ema_layers(ema_periods, list(s.keys), list(s.order), s.value)
    first = dict(layers[0])
    first.update(calendar_columns(F.col(time_column)))
    first.update(sma_columns(s, list(dict.fromkeys(list(preset.sma) + [preset.macd_slow]))))
    first.update(bollinger_columns(s, preset.bollinger_n, preset.bollinger_k))
    first["_rsi_d"] = price_change(s)
    first.update(volatility_columns(s, preset.volatility_n))
    first.update(momentum_columns(s, preset.momentum))
    if labels:
        first.update(target_columns(s, preset.horizons))
    second = dict(layers[1])
    second[f"rsi_{preset.rsi_n}"] = rsi_column(s, preset.rsi_n)
    out = apply_layers(df, [first, second] + layers[2:])
    out = out.withColumn("macd_line", F.col(f"ema_{preset.macd_fast}") - F.col(f"ema_{preset.macd_slow}"))
    out = out.withColumns({
        "macd_signal": F.avg("macd_line").over(s.trailing(preset.macd_signal)),
    })
    out = out.withColumn("macd_histogram", F.col("macd_line") - F.col("macd_signal"))
    return out.select(*df.columns, *preset.feature_names(labels))
