"""Walk-forward forecasts against a model fitted anew for each fold, and a prediction model kept over restarts."""

import datetime as dt
import random
from types import SimpleNamespace

import pytest
from helpers import T0
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tickwise.operators.backtest import walk_forward
from tickwise.plans.models import walk_forward_forecasts_job
from tickwise.streaming import queries

DAY = dt.timedelta(days=1)
SCHEMA = "timestamp timestamp, known timestamp, a double, b double, same double, y double"


def test_each_fold_equals_a_model_of_the_rows_known_before(spark):
    rng, rows = random.Random(2), []
    for i in range(400):
        at, a = T0 + i * DAY / 8, rng.gauss(100, 20)
        b = a + rng.gauss(0, 1)
        rows.append((at, at + rng.choice([1, 3]) * DAY, a, b, 7.0, 0.1 * a - 0.3 * b + rng.gauss(0, 1)))
    df = spark.createDataFrame(rows, SCHEMA)
    got = walk_forward(df, ["a", "b", "same"], "y").toPandas()
    assert len(got) == sum(at >= T0 + 30 * DAY for at, *_ in rows) and set(got["fold"]) == {0, 1, 2}
    inputs = VectorAssembler(inputCols=["a", "b", "same"], outputCol="features").transform(df)
    for fold in range(3):
        start = T0 + (30 + 7 * fold) * DAY
        model = LinearRegression(labelCol="y", regParam=0.01, solver="normal").fit(inputs.where(F.col("known") <= F.lit(start)))
        direct = {r.timestamp: r.prediction for r in model.transform(inputs).select("timestamp", "prediction").collect()}
        part = got[got["fold"] == fold]
        assert part["predicted"].tolist() == pytest.approx([direct[t.to_pydatetime()] for t in part["timestamp"]], abs=1e-6)


def test_equal_labels_and_no_rows(spark):
    rows = [(T0 + i * DAY, T0 + (i + 1) * DAY, float(i), float(i * i), 1.0, 0.3) for i in range(50)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [r.predicted for r in walk_forward(df, ["a", "b"], "y").collect()] == pytest.approx([0.3] * 20)
    assert walk_forward(df.limit(0), ["a", "b"], "y").count() == 0


def test_forecasts_of_the_candle_history(spark, sf001):
    found = walk_forward_forecasts_job(spark, sf001)
    checked = found.agg(F.count("*").alias("n"), F.countDistinct("symbol", "timestamp").alias("keys"),
                        F.max(F.abs("predicted_pct_change_1")).alias("largest")).first()
    assert checked.n == checked.keys > 0 and checked.largest < float("inf")


def test_a_restart_keeps_the_model(spark, tmp_path):
    def trained(constant):
        regression = SimpleNamespace(coefficients=Vectors.dense(0.0, 1.0, 2.0), intercept=constant)
        return SimpleNamespace(stages=[regression])

    path = str(tmp_path / "model")
    first = queries.kept_weights(spark, path, lambda: trained(5.0))
    assert first == [0.0, 1.0, 2.0, 5.0] == queries.kept_weights(spark, path, lambda: trained(6.0))
