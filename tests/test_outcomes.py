"""Forecasts meet the next candle, whichever stream is ahead and wherever the job stops."""

import json

import pytest

from tickwise.schemas import CANDLE_SCHEMA
from tickwise.streaming.jobs import run_forecast_outcomes

CANDLES = {"a": {0: 10.0, 4: 11.0, 12: 9.0, 16: 9.0, 20: 12.0}, "b": {4: 5.0}, "A": {8: 1.0, 12: 2.0}}
FORECASTS = [("a", 0, 3.0), ("a", 4, 1.0), ("a", 12, -1.0), ("a", 20, 5.0), ("b", 4, 1.0), ("A", 8, 0.0)]


@pytest.mark.parametrize("steps", [["fc"], ["f", "c"], ["c", "f"], ["c<12", "f<12", "f", "c"]])
def test_outcomes_do_not_depend_on_the_order_of_arrival(spark, tmp_path, steps):
    topic, table, out = (str(tmp_path / name) for name in ("topic", "candles", "outcomes"))
    sent = set()
    for step in steps:
        kinds, _, before = step.partition("<")
        for kind in kinds:
            rows = FORECASTS if kind == "f" else [(s, t, c) for s, of in CANDLES.items() for t, c in of.items()]
            rows = [r for r in rows if (kind, *r) not in sent and r[1] < int(before or 99)]
            sent |= {(kind, *r) for r in rows}
            if kind == "c":
                df = spark.createDataFrame([{"symbol": s, "open_time": t, "close": c} for s, t, c in rows], CANDLE_SCHEMA)
            else:
                df = spark.createDataFrame([(json.dumps({"symbol": s, "open_time": t, "price": CANDLES[s][t],
                                                         "predicted_pct_change_1": p}),) for s, t, p in rows * 2], "value string")
            df.coalesce(1).write.mode("append").parquet(table if kind == "c" else topic)
        run_forecast_outcomes(spark, topic, table, out, str(tmp_path / "checkpoint"))
    got = sorted((r.symbol, r.open_time, r.outcome_open_time, round(r.actual_pct_change_1, 6), round(r.error, 6), r.direction_hit)
                 for r in spark.read.parquet(out).collect())
    assert got == [("A", 8, 12, 100.0, -100.0, False), ("a", 0, 4, 10.0, -7.0, True),
                   ("a", 4, 12, round(-200 / 11, 6), round(1 + 200 / 11, 6), False), ("a", 12, 16, 0.0, -1.0, True)]
