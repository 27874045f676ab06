"""Stateful per-symbol indicator preset over a stream of closed bars."""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

import tickwise
from tickwise.functions.calendar import calendar_columns
from tickwise.operators.indicators import Preset
from tickwise.schemas import BAR_COLUMNS, BAR_SCHEMA, CALENDAR_COLUMNS
from tickwise.streaming.incremental import FeatureState

# Ship the package with the function instead of requiring it on every worker.
cloudpickle.register_pickle_by_value(tickwise)

_STATE = StructType([StructField("state", StringType())])
_BAR_IN = ["symbol", "start_us", "end_us", "price", "volume", "ts_us"]


def _value_names(preset: Preset, labelled: bool) -> list[str]:
    return [n for n in preset.feature_names(labelled) if n not in CALENDAR_COLUMNS]


def _output_schema(preset: Preset, labelled: bool) -> StructType:
    fields = [
        StructField("symbol", StringType()),
        StructField("start_us", LongType()),
        StructField("end_us", LongType()),
        StructField("price", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("ts_us", LongType()),
    ]
    for name in _value_names(preset, labelled):
        fields.append(StructField(name, IntegerType() if name.startswith("target_direction") else DoubleType()))
    return StructType(fields)


def feature_schema(preset: Preset = Preset(), labelled: bool = False) -> StructType:
    """Columns of the enriched bars."""
    whole = (*CALENDAR_COLUMNS, *[n for n in preset.feature_names(labelled) if n.startswith("target_direction")])
    more = [StructField(n, IntegerType() if n in whole else DoubleType()) for n in preset.feature_names(labelled)]
    return StructType([*BAR_SCHEMA.fields, *more])


def make_updater(preset: Preset, labelled: bool):
    """The ``applyInPandasWithState`` function: sort each symbol's new bars, skip any
    at or before the last processed bar, step the state, emit feature rows."""
    columns = _BAR_IN + _value_names(preset, labelled)

    def update(key, batches, state):
        saved = state.get[0] if state.exists else None
        st = FeatureState(preset, saved)
        parts = [b for b in batches if len(b)]
        out = pd.DataFrame([], columns=columns)
        if parts:
            bars = pd.concat(parts, ignore_index=True)[_BAR_IN].sort_values("ts_us", kind="stable")
            bars = bars.drop_duplicates("ts_us")
            if st.last is not None:
                bars = bars[bars["ts_us"] > st.last]
            if len(bars):
                bars = bars.reset_index(drop=True)
                out = pd.concat([bars, pd.DataFrame(st.steps(bars["price"].to_numpy(float)))], axis=1)
                st.last = int(bars["ts_us"].iloc[-1])
                if labelled:
                    rows = out.astype(object).where(out.notna(), None).to_dict("records")
                    out = pd.DataFrame([r for row in rows for r in st.hold(row)], columns=columns)
        state.update((st.dump(),))
        yield out

    return update


def stream_features(bars: DataFrame, preset: Preset = Preset(), labelled: bool = False,
                    output_mode: str = "append") -> DataFrame:
    """Enrich a stream of closed bars with the preset, per symbol with keyed state.

    Without ``labelled`` each bar is emitted once with its 30 non-label columns; with
    it, each bar is held until the bars its horizons need have arrived, then emitted
    with its forward labels (a symbol's last bars stay held).
    """
    inp = bars.select(
        "symbol",
        F.unix_micros("window_start").alias("start_us"),
        F.unix_micros("window_end").alias("end_us"),
        "price",
        "volume",
        F.unix_micros("timestamp").alias("ts_us"),
    )
    out = inp.groupBy("symbol").applyInPandasWithState(
        make_updater(preset, labelled), _output_schema(preset, labelled), _STATE, output_mode,
        GroupStateTimeout.NoTimeout,
    )
    ts = F.timestamp_micros("ts_us")
    shaped = out.select(
        "symbol",
        F.timestamp_micros("start_us").alias("window_start"),
        F.timestamp_micros("end_us").alias("window_end"),
        "price",
        "volume",
        ts.alias("timestamp"),
        *[c for c in out.columns if c not in _BAR_IN],
    )
    shaped = shaped.withColumns(calendar_columns(F.col("timestamp")))
    return shaped.select(*BAR_COLUMNS, *preset.feature_names(labelled))
