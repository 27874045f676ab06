"""Published forecasts set against what the price did next, as candles close."""

from __future__ import annotations

import json
from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

MATCHED = "symbol string, open_time long, outcome_open_time long, price double, predicted double, close double"
OUTCOME_SCHEMA = ("symbol string, open_time long, outcome_open_time long, price double, predicted_pct_change_1 double, "
                  "actual_pct_change_1 double, error double, direction_hit boolean")


def match_outcomes(key, batches, state):
    """Give each forecast of a symbol the first candle after it, whichever of the two arrives first.

    Both streams go forward in time, so a forecast at or before the last one is a copy. Kept are
    the forecasts that wait for a candle, and the candles that a forecast still to come may need:
    those after the last forecast.
    """
    last, waiting, candles = json.loads(state.get[0]) if state.exists else (-(2**63), [], [])
    rows = pd.concat(list(batches), ignore_index=True).sort_values("open_time")
    new = rows[rows["is_forecast"] & (rows["open_time"] > last)].drop_duplicates("open_time")
    waiting += [list(r) for r in new[["open_time", "price", "predicted"]].itertuples(index=False, name=None)]
    candles += [list(r) for r in rows.loc[~rows["is_forecast"], ["open_time", "price"]].itertuples(index=False, name=None)]
    last, times = max([last, *new["open_time"].tolist()]), [c[0] for c in candles]
    found, left = [], []
    for forecast in waiting:
        at = bisect_right(times, forecast[0])
        if at < len(times):
            found.append((key[0], forecast[0], times[at], *forecast[1:], candles[at][1]))
        else:
            left.append(forecast)
    state.update((json.dumps([last, left, [c for c in candles if c[0] > last]]),))
    yield pd.DataFrame(found, columns=["symbol", "open_time", "outcome_open_time", "price", "predicted", "close"])


def forecast_outcomes(forecasts: DataFrame, candles: DataFrame) -> DataFrame:
    """A stream of forecasts, each with its symbol's next candle of another stream, once that has closed.

    ``forecasts`` has ``symbol, open_time, price, predicted_pct_change_1``, ``candles`` has
    ``symbol, open_time, close``. Missing candles are not filled, and a symbol's last forecast waits.
    """
    told = forecasts.select("symbol", "open_time", "price", F.col("predicted_pct_change_1").alias("predicted"), F.lit(True).alias("is_forecast"))
    closed = candles.select("symbol", "open_time", F.col("close").alias("price"), F.lit(None).cast("double").alias("predicted"),
                            F.lit(False).alias("is_forecast"))
    matched = told.union(closed).groupBy("symbol").applyInPandasWithState(
        match_outcomes, MATCHED, "state string", "append", GroupStateTimeout.NoTimeout)
    actual = F.try_divide(F.col("close") - F.col("price"), F.col("price")) * 100
    return matched.select(
        "symbol", "open_time", "outcome_open_time", "price", F.col("predicted").alias("predicted_pct_change_1"),
        actual.alias("actual_pct_change_1"), (F.col("predicted") - actual).alias("error"),
        ((F.col("predicted") > 0) == (actual > 0)).alias("direction_hit"))
