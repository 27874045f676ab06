"""Calendar fields of an event time, in the session time zone (UTC in our jobs)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# First and last epoch millisecond of the years 1 to 9999, which timestamps can hold.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def instant(epoch_ms: Column) -> Column:
    """The exact time of ``epoch_ms``; null outside the years 1 to 9999."""
    return F.when(epoch_ms.between(FIRST_MS, LAST_MS), F.timestamp_millis(epoch_ms))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """hour_of_day, day_of_week (1 = Sunday .. 7 = Saturday), day_of_month, month,
    is_weekend (1 on Sunday or Saturday, else 0; 0 for a null time)."""
    dow = F.dayofweek(ts)
    return {
        "hour_of_day": F.hour(ts).cast("int"),
        "day_of_week": dow.cast("int"),
        "day_of_month": F.dayofmonth(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "is_weekend": F.when(dow.isin(1, 7), F.lit(1)).otherwise(F.lit(0)).cast("int"),
    }


def add_time_features(df: DataFrame, timestamp_column: str = "timestamp") -> DataFrame:
    """Append the five calendar columns of ``timestamp_column``."""
    return df.withColumns(calendar_columns(F.col(timestamp_column)))
