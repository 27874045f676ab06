"""Streaming jobs as queries: run over the trade topic folder, return the sinks.

Each function starts the job's streaming queries on ``<root>/trade_envelopes.parquet``
with fresh checkpoints under the session's shared folder, lets them consume what is
available, and returns what the sinks hold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.backtest import linear_prediction
from tickwise.operators.dedup import latest_bar_versions
from tickwise.operators.indicators import Preset
from tickwise.plans.models import fit_returns, model_inputs, training_examples, weights_of
from tickwise.schemas import BAR_COLUMNS, BAR_SCHEMA, CANDLE_SCHEMA, MODEL_FEATURES, NON_LABEL_FEATURES, TRADE_SCHEMA
from tickwise.session import new_work_dir, read_table, table_path, use_utc
from tickwise.sources.topics import encode_records, folder_or_file, raw_messages
from tickwise.streaming.jobs import (
    BAR_SCHEMA_WITH_BATCH,
    PipelinePaths,
    TopicSource,
    last_printed,
    read_features,
    run_bar_store_upsert,
    run_console_bars,
    candle_bars,
    decode_forecasts,
    publish_features,
    run_features,
    run_forecast_outcomes,
    run_pipeline,
    run_publish_trades,
    run_silence_alerts,
    run_stream_bars,
    run_stream_candles,
    run_stream_dedup,
    run_stream_quarantine,
    run_trade_source,
    sink_rows,
    upserted_table,
    warm_up,
)
from tickwise.streaming.outcomes import OUTCOME_SCHEMA


def _start(spark: SparkSession, root: str, name: str):
    use_utc(spark)
    return TopicSource(root), new_work_dir(spark, name)


def trade_source_job(spark: SparkSession, root: str) -> DataFrame:
    """The trade topic read as a stream from its start; every message once, as text."""
    src, work = _start(spark, root, "trade_source")
    run_trade_source(spark, src, f"{work}/out", f"{work}/checkpoint")
    return sink_rows(spark, f"{work}/out", raw_messages(src.read(spark)).schema)


def stream_bars_job(spark: SparkSession, root: str, duration: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    """Closed per-symbol bars appended by the watermarked stream."""
    src, work = _start(spark, root, "stream_bars")
    run_stream_bars(spark, src, f"{work}/bars", f"{work}/checkpoint", duration, delay)
    return sink_rows(spark, f"{work}/bars", BAR_SCHEMA).select(*BAR_COLUMNS)


def stream_candles_job(spark: SparkSession, root: str) -> DataFrame:
    """Closed 4-hour candles appended by the watermarked stream."""
    src, work = _start(spark, root, "stream_candles")
    run_stream_candles(spark, src, f"{work}/candles", f"{work}/checkpoint")
    return sink_rows(spark, f"{work}/candles", CANDLE_SCHEMA)


def silent_symbols_job(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of symbols that stopped trading for an hour, one for each silence."""
    src, work = _start(spark, root, "silent_symbols")
    run_silence_alerts(spark, src, f"{work}/alerts", f"{work}/checkpoint")
    return sink_rows(spark, f"{work}/alerts", "symbol string, silent_from timestamp, alert_time timestamp")


def stream_dedup_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """Trades of the stream with re-sent copies dropped within the watermark."""
    src, work = _start(spark, root, "stream_dedup_trades")
    run_stream_dedup(spark, src, f"{work}/out", f"{work}/checkpoint")
    return sink_rows(spark, f"{work}/out", TRADE_SCHEMA).select(
        "symbol", "trade_id", "price", "quantity", "timestamp", "is_buyer_maker")


def stream_trade_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Status of every streamed message, from the clean table and the quarantine folder."""
    src, work = _start(spark, root, "stream_trade_quarantine")
    run_stream_quarantine(spark, src, work, f"{work}/checkpoint")
    places = "partition int, offset bigint"
    clean = sink_rows(spark, f"{work}/clean", places).select(
        "partition", "offset", F.lit("valid").alias("status"), F.lit(None).cast("string").alias("reason"),
        F.lit(None).cast("string").alias("raw_value"))
    bad = sink_rows(spark, f"{work}/quarantine", f"{places}, reason string, raw_value string").select(
        "partition", "offset", F.lit("quarantined").alias("status"), "reason", "raw_value")
    return clean.unionByName(bad)


def console_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Live one-minute bars printed in update mode; returns the last printed version of each."""
    src, work = _start(spark, root, "console_sink")
    run_console_bars(spark, src, f"{work}/log", f"{work}/checkpoint")
    return last_printed(sink_rows(spark, f"{work}/log", BAR_SCHEMA_WITH_BATCH))


def stream_exchange_trades_job(spark: SparkSession, root: str) -> DataFrame:
    """Tracked trades published to the trade topic as exchange frames arrive; returns the topic's rows."""
    _, work = _start(spark, root, "stream_exchange_trades")
    schema = read_table(spark, root, "exchange_frames").schema
    frames = spark.readStream.schema(schema).parquet(folder_or_file(table_path(root, "exchange_frames")))
    run_publish_trades(frames, read_table(spark, root, "watchlist"), f"{work}/topic", f"{work}/checkpoint")
    return sink_rows(spark, f"{work}/topic", "value string").select(F.from_json("value", TRADE_SCHEMA).alias("t")).select("t.*")


def _candle_features(spark: SparkSession, src: TopicSource, work: str, also=None):
    paths = PipelinePaths(work)
    run_stream_candles(spark, src, f"{work}/candles", paths.checkpoint("candles"))
    publish_features(candle_bars(spark, f"{work}/candles"), paths, also=also)
    return paths


def stream_candle_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Closed 4-hour candles of the stream, each enriched once with the preset over their closes."""
    found = read_features(spark, _candle_features(spark, *_start(spark, root, "stream_candle_features")))
    opened = F.unix_millis("window_start").alias("open_time")
    return found.select("symbol", opened, "timestamp", "price", "volume", *NON_LABEL_FEATURES)


def kept_weights(spark: SparkSession, path: str, train: Callable[[], PipelineModel]) -> list[float]:
    """The weights of the model stored at ``path``; trains and stores it if there is none yet."""
    schema = "weights array<double>"
    if sink_rows(spark, path, schema).isEmpty():
        spark.createDataFrame([(weights_of(train()),)], schema).write.mode("append").parquet(path)
    return sink_rows(spark, path, schema).first()["weights"]


def run_predictions(spark: SparkSession, src: TopicSource, work: str, train: Callable[[], PipelineModel]) -> DataFrame:
    """Publish a predicted change of price for each candle the trade stream closes; returns the topic's rows.

    The model is kept in ``work`` beside the checkpoints, so a restart goes on with the same one.
    Candles that lack a model input get no prediction.
    """
    weights = F.lit(kept_weights(spark, f"{work}/model", train))

    def publish(features: DataFrame, batch_id: int):
        opened = F.unix_millis("window_start").alias("open_time")
        rows = model_inputs(features, "symbol", opened, "timestamp").select(
            "symbol", "open_time", "timestamp", "price",
            linear_prediction(weights, MODEL_FEATURES).alias("predicted_pct_change_1"))
        encode_records(rows).write.mode("overwrite").parquet(f"{work}/predictions/batch={batch_id}")

    _candle_features(spark, src, work, publish)
    return decode_forecasts(sink_rows(spark, f"{work}/predictions", "value string"))


def stream_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    """Trade stream to closed candles, features and a predicted change of price for each candle.

    The model is trained once, before the stream starts.
    """
    src, work = _start(spark, root, "stream_predictions")
    return run_predictions(spark, src, work, lambda: fit_returns(training_examples(spark, root)))


def stream_forecast_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """The live forecasts, each set against the change of price its symbol's next candle really brought."""
    src, work = _start(spark, root, "stream_forecast_outcomes")
    run_predictions(spark, src, work, lambda: fit_returns(training_examples(spark, root)))
    run_forecast_outcomes(spark, f"{work}/predictions", f"{work}/candles", f"{work}/outcomes", f"{work}/checkpoints/outcomes")
    return sink_rows(spark, f"{work}/outcomes", OUTCOME_SCHEMA)


def _features(spark: SparkSession, root: str, name: str, labelled: bool, console: bool = False):
    src, work = _start(spark, root, name)
    paths = PipelinePaths(work)
    run_stream_bars(spark, src, paths.bars, paths.checkpoint("bars"))
    run_features(spark, paths.bars, paths, Preset(), labelled, console)
    return paths


def stream_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Closed bars enriched with the preset by per-symbol state; each bar emitted once."""
    return read_features(spark, _features(spark, root, "stream_features", False))


def warm_start_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The feature job started at the topic's latest messages, its indicators warmed up from the stored bars.

    The latest messages are those written to the topic after the last stored bar was. Stored
    bars give no rows themselves.
    """
    src, work = _start(spark, root, "warm_start_features")
    paths, stored = PipelinePaths(work), read_table(spark, root, "bar_store")
    warm_up(spark, latest_bar_versions(stored), paths)
    run_pipeline(spark, replace(src, since=stored.agg(F.max("written_at")).first()[0]), paths, console=False)
    return read_features(spark, paths)


def stream_labelled_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Closed bars held until the next bar closes, then emitted with their labels."""
    return read_features(spark, _features(spark, root, "stream_labelled_features", True), labelled=True)


def stream_trades_to_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole streaming job: trade topic -> closed bars -> preset -> console and
    features topic, one checkpoint per query. Returns the features written."""
    src, work = _start(spark, root, "stream_trades_to_features")
    paths = PipelinePaths(work)
    run_pipeline(spark, src, paths, console=True)
    return read_features(spark, paths)


def feature_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Keyed JSON messages the streaming job appends to the features topic."""
    src, work = _start(spark, root, "feature_sink")
    paths = PipelinePaths(work)
    run_pipeline(spark, src, paths, console=False)
    return sink_rows(spark, paths.features_topic, "key string, value string").select("key", "value")


def stream_bar_store_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Closed bars of the stream upserted, batch by batch, into the stored bar table."""
    src, work = _start(spark, root, "stream_bar_store_upsert")
    run_bar_store_upsert(spark, src, f"{work}/store", work)
    store = read_table(spark, root, "bar_store")
    merged = upserted_table(spark, store, work)
    merged.write.mode("overwrite").parquet(f"{work}/table")
    return spark.read.parquet(f"{work}/table")
