"""Arithmetic that yields null instead of failing on data-dependent divisors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_change(new: Column, base: Column) -> Column:
    """``(new - base) / base * 100``; null when either side is null or base is 0."""
    return F.try_divide(new - base, base) * F.lit(100.0)


def ratio_pct(part: Column, whole: Column) -> Column:
    """``part / whole * 100``; null when whole is 0 or either side is null."""
    return F.try_divide(part, whole) * F.lit(100.0)
