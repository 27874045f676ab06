"""The tracked-symbol watchlist: a small dimension table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_symbol(col: Column) -> Column:
    """A symbol as compared against the watchlist: without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def tracked_symbols(watchlist: DataFrame) -> DataFrame:
    """Distinct cleaned symbols of the watchlist (column ``tracked``)."""
    return watchlist.select(clean_symbol(F.col("symbol")).alias("tracked")).where(F.col("tracked").isNotNull()).distinct()


def keep_tracked(df: DataFrame, watchlist: DataFrame, symbol_column: str = "symbol") -> DataFrame:
    """Rows whose cleaned symbol is on the watchlist; watchlist repeats never duplicate a row."""
    tracked = tracked_symbols(watchlist)
    return df.join(tracked, clean_symbol(F.col(symbol_column)) == F.col("tracked"), "left_semi")
