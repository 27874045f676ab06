"""Models of the next bar's price change, trained on the training tables and judged on their later part."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators.backtest import walk_forward
from tickwise.operators.dedup import most_complete_candles
from tickwise.plans.candles import candle_features
from tickwise.plans.common import candle_messages
from tickwise.plans.features import latest_features_per_symbol_job, training_rows, training_set_job
from tickwise.schemas import MODEL_ALIASES, MODEL_FEATURES, MODEL_LABEL
from tickwise.session import new_work_dir
from tickwise.sources.topics import encode_records, write_topic

TRAINING_SHARE = 0.8


def training_examples(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs and label of every 4-hour bar, from the candle history and from the trades.

    Written as a table first, because training reads it several times.
    """
    candles = most_complete_candles(candle_messages(spark, root).where(F.col("interval") == "4h"))
    rows = training_rows(candle_features(candles)).unionByName(training_set_job(spark, root))
    table = new_work_dir(spark, "model_examples")
    rows.write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def split_by_time(rows: DataFrame, share: float = TRAINING_SHARE) -> tuple[DataFrame, DataFrame]:
    """The earliest ``share`` of the rows to train on, and the later ones to judge by."""
    cut = rows.agg(F.percentile_approx("timestamp", share, 10_000).alias("cut"))
    marked = rows.crossJoin(F.broadcast(cut))  # the one row of an aggregate
    return marked.where("timestamp <= cut").drop("cut"), marked.where("timestamp > cut").drop("cut")


def fit_returns(rows: DataFrame, regularization: float = 0.01) -> PipelineModel:
    """A linear regression of the next bar's percentage change on the model inputs."""
    regression = LinearRegression(labelCol=MODEL_LABEL, predictionCol="predicted", regParam=regularization)
    return Pipeline(stages=[VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features"), regression]).fit(rows)


def fit_direction(rows: DataFrame, regularization: float = 0.01) -> PipelineModel:
    """A logistic regression of ``up``, whether the next bar's price is higher, on the model inputs."""
    regression = LogisticRegression(labelCol="up", predictionCol="predicted", regParam=regularization)
    return Pipeline(stages=[VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features"), regression]).fit(rows)


def return_errors(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row: the count, the root mean square and mean absolute error, and the error of always saying 0."""
    error = F.col("predicted") - F.col(MODEL_LABEL)
    return model.transform(rows).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(F.col(MODEL_LABEL) * F.col(MODEL_LABEL))).alias("rmse_of_no_change"),
    )


def direction_errors(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One row: the count, the share of right answers, the share of rises and the mean log loss."""
    chance = F.greatest(F.lit(1e-15), F.least(F.lit(1 - 1e-15), vector_to_array("probability")[1]))
    return model.transform(rows).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("predicted") == F.col("up")).cast("double")).alias("accuracy"),
        F.avg("up").alias("share_up"),
        F.avg(-F.log(F.when(F.col("up") == 1, chance).otherwise(1 - chance))).alias("log_loss"),
    )


def train_return_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train the regression on the earlier bars and report its errors on the later ones."""
    early, late = split_by_time(training_examples(spark, root))
    return return_errors(fit_returns(early), late)


def train_direction_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Train the classifier of rises on the earlier bars and report its errors on the later ones."""
    rows = training_examples(spark, root).withColumn("up", (F.col(MODEL_LABEL) > 0).cast("double"))
    early, late = split_by_time(rows)
    return direction_errors(fit_direction(early), late)


def model_inputs(features: DataFrame, *keys: str | Column) -> DataFrame:
    """``keys`` and the model inputs of enriched bars; bars that lack any are left out."""
    return features.select(*keys, *[F.col(MODEL_ALIASES.get(c, c)).alias(c) for c in MODEL_FEATURES]).dropna()


def predict_returns_job(spark: SparkSession, root: str, topic_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Score each symbol's latest bar with a model of all labelled bars, and publish the predictions.

    Symbols whose latest bar lacks a model input are left out. Returns the keyed messages as published.
    """
    topic_dir = topic_dir or new_work_dir(spark, "prediction_topic")
    latest = model_inputs(latest_features_per_symbol_job(spark, root), "symbol", "timestamp")
    scored = fit_returns(training_examples(spark, root)).transform(latest)
    messages = encode_records(scored.select("symbol", "timestamp", "price", F.col("predicted").alias("predicted_pct_change_1")))
    write_topic(messages, topic_dir, fmt)
    return spark.read.parquet(topic_dir) if fmt == "parquet" else messages


def walk_forward_forecasts_job(spark: SparkSession, root: str) -> DataFrame:
    """Each 4-hour candle's next price change as a model of what was known before would have forecast it.

    After a first period of 30 days, every 7 days have a new model. Returns the forecasts
    beside what really happened.
    """
    candles = most_complete_candles(candle_messages(spark, root).where(F.col("interval") == "4h"))
    following = F.lead("timestamp").over(Window.partitionBy("symbol").orderBy("timestamp"))
    features = candle_features(candles).withColumn("known", following + F.expr("INTERVAL 4 HOURS"))
    table = new_work_dir(spark, "backtest_examples")
    model_inputs(features, "symbol", "timestamp", "known", MODEL_LABEL).write.parquet(table)
    forecasts = walk_forward(spark.read.parquet(table), MODEL_FEATURES, MODEL_LABEL)
    return forecasts.select(
        "fold", "symbol", "timestamp", "price", F.col(MODEL_LABEL).alias("actual_pct_change_1"),
        F.col("predicted").alias("predicted_pct_change_1"))


def weights_of(model: PipelineModel) -> list[float]:
    """The regression's weights in the order of the model inputs, then its constant."""
    regression = model.stages[-1]
    return [*regression.coefficients.toArray().tolist(), float(regression.intercept)]
