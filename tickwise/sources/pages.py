"""Raw REST candle history pages: flattening and fetch audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.json import number, sole_value
from tickwise.schemas import CANDLE_ARRAY_FIELDS, CANDLE_SCHEMA

_TYPES = {f.name: f.dataType.simpleString() for f in CANDLE_SCHEMA.fields}


def page_candles(pages: DataFrame) -> DataFrame:
    """Add ``candles``: the text of each element of the payload, null when the
    payload is not a JSON array (an error object, say)."""
    return pages.withColumn("candles", sole_value(F.col("payload"), "array<string>"))


def _positions(candle: Column) -> Column:
    """The positions of one candle as text; null when the element is not an array."""
    return F.from_json(candle, "array<string>")


def normalize_candles(pages: DataFrame) -> DataFrame:
    """One typed candle row per array element of each page.

    position is the element's 0-based index. Positions 0-10 map to open_time ..
    taker_buy_quote_asset_volume; quoted numbers are read as numbers and a missing or
    unreadable position is null, as are all positions of an element that is not an array. symbol is the page symbol lower-cased; interval is the
    page interval. Repeats across pages stay repeated.
    """
    exploded = page_candles(pages).select(
        "page_id", "symbol", "interval", F.posexplode("candles").alias("position", "candle")
    ).withColumn("arr", _positions(F.col("candle")))
    texts = {name: F.get(F.col("arr"), i) for i, name in enumerate(CANDLE_ARRAY_FIELDS)}
    fields = [
        (number(text) if _TYPES[name] == "double" else text.try_cast(_TYPES[name])).alias(name)
        for name, text in texts.items()
    ]
    return exploded.select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        F.lower(F.col("symbol")).alias("symbol"),
        *fields,
        "interval",
    )


def audit_fetches(pages: DataFrame) -> DataFrame:
    """One row per fetch (pages sharing symbol, interval, end_time).

    pages, error_pages (payload not a JSON array), candles (array elements),
    first_open/last_open (min/max element open time) and ended_empty (the page
    fetched last, ties by highest page_id, is exactly ``[]``).
    """
    with_arrays = page_candles(pages).withColumns(
        {
            "_n": F.coalesce(F.size("candles"), F.lit(0)),
            "_opens": F.transform("candles", lambda c: F.get(_positions(c), 0).try_cast("bigint")),
        }
    )
    return with_arrays.groupBy("symbol", "interval", "end_time").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("candles").isNull(), 1)).alias("error_pages"),
        F.sum("_n").cast("bigint").alias("candles"),
        F.min(F.array_min("_opens")).alias("first_open"),
        F.max(F.array_max("_opens")).alias("last_open"),
        F.max_by(F.col("payload") == F.lit("[]"), F.struct("fetched_at", "page_id")).alias("ended_empty"),
    )
