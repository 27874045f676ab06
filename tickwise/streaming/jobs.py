"""Streaming jobs over the trade topic.

Each job reads the topic as a stream, keeps its progress in a checkpoint folder,
and writes to a sink folder (Parquet stand-ins for topics and tables; the Kafka
format is a drop-in where a connector is installed). The ``run_*`` functions run
the queries until the input available now is consumed and return their sinks'
contents; on a live feed the same queries run with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickwise.functions.calendar import instant
from tickwise.operators.bars import CANDLE_OUTPUT, interval_label, time_bars
from tickwise.operators.dedup import earliest_trade_copies, latest_bar_versions
from tickwise.operators.indicators import Preset
from tickwise.plans.frames import trade_messages_of
from tickwise.plans.store import merge_bars
from tickwise.schemas import BAR_COLUMNS, BAR_SCHEMA, CANDLE_SCHEMA, INTERVAL_MS, TRADE_FIELDS
from tickwise.session import make_dir, use_utc
from tickwise.sources.frames import normalize_trades
from tickwise.sources.topics import (
    decode_trades,
    encode_records,
    message_status,
    raw_messages,
    read_topic_stream,
    with_event_time,
)
from tickwise.sources.watchlist import keep_tracked
from tickwise.streaming.features import feature_schema, stream_features
from tickwise.streaming.outcomes import forecast_outcomes

TRADE_TABLE = "trade_envelopes.parquet"
BAR_SCHEMA_WITH_BATCH = StructType(BAR_SCHEMA.fields + [StructField("batch_id", LongType())])


@dataclass(frozen=True)
class TopicSource:
    """Where the trade topic is read from: a folder of envelope files, or Kafka.

    With ``since``, only messages written to the topic after that moment are read.
    """

    location: str
    fmt: str = "parquet"
    file_glob: str | None = TRADE_TABLE
    max_files_per_trigger: int | None = None
    options: dict = field(default_factory=dict)
    since: datetime | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        opts = dict(self.options)
        if self.max_files_per_trigger and self.fmt != "kafka":
            opts["maxFilesPerTrigger"] = str(self.max_files_per_trigger)
        if self.since and self.fmt == "kafka":
            opts["startingTimestamp"] = str(int(self.since.timestamp() * 1000))  # skips whole stretches of the topic
        messages = read_topic_stream(spark, self.location, self.fmt, opts, self.file_glob)
        return messages.where(F.col("timestamp") > F.lit(self.since)) if self.since else messages


def _run(writer, available_now: bool = True, every: str | None = None):
    """Run until the input available now is consumed, or start a query that keeps
    running (every ``every``, e.g. '1 minute') and return its handle."""
    if every:
        return writer.trigger(processingTime=every).start()
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def sink_rows(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a stream has written to ``path`` so far; no rows of ``schema`` before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)  # no file there yet to take the schema from


def table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table folder that another stream writes to, read as a stream; it may not exist yet."""
    make_dir(spark, path)
    return spark.readStream.schema(schema).parquet(path)


def trade_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Decoded trades of the topic stream with event time as a timestamp."""
    use_utc(spark)
    return with_event_time(decode_trades(source.read(spark)))


def closed_bars(trades: DataFrame, duration: str = "1 minute", delay: str = "10 minutes") -> DataFrame:
    """Event-time bars that are final: the watermark trails the largest trade time of
    any message by ``delay``; a bar is appended once its end passes the watermark, and
    trades for a bar already emitted are dropped (its state is gone)."""
    t = trades.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    # Messages without a symbol still advance the watermark: they form their own group,
    # dropped after aggregation through an aggregate flag (which cannot be pushed below
    # the watermark the way a filter on the symbol would be).
    g = t.groupBy(F.col("symbol"), F.window("timestamp", duration).alias("w")).agg(
        F.avg("price").alias("price"), F.sum("quantity").alias("volume"),
        F.max(F.col("symbol").isNotNull()).alias("_keyed"))
    return g.where(F.col("_keyed")).select(
        "symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "price", "volume",
        F.col("w.start").alias("timestamp"))


def run_stream_bars(spark: SparkSession, source: TopicSource, bar_dir: str, checkpoint: str,
                    duration: str = "1 minute", delay: str = "10 minutes", available_now: bool = True,
                    every: str | None = None, writers_per_date: int = 4):
    """Append closed bars of the trade stream to the bar table at ``bar_dir``.

    The table is partitioned by the bar's UTC date, so readers that filter on a day
    range prune whole folders. Each micro-batch writes up to ``writers_per_date`` files
    per date, not one per shuffle partition, and a symbol's bars of a date share a file.
    """
    bars = closed_bars(trade_stream(spark, source), duration, delay).withColumn("date", F.to_date("window_start"))
    bars = bars.repartition("date", F.pmod(F.xxhash64("symbol"), F.lit(writers_per_date)))
    w = bars.writeStream.format("parquet").outputMode("append").partitionBy("date").option("path", bar_dir).option(
        "checkpointLocation", checkpoint)
    return _run(w, available_now, every)


def closed_candles(trades: DataFrame, interval_ms: int = INTERVAL_MS["4h"], delay: str = "10 minutes") -> DataFrame:
    """Exchange-style candles of the trade stream, appended once their interval closes.

    Every message with a trade time advances the watermark; only complete trades
    (symbol, price, quantity, time and id present) enter a candle. Of the copies of a trade
    the one first in the topic counts, in whatever batches they arrive; copies carry the
    trade's time, so they meet in one interval. The trades of open intervals are kept as state.
    """
    length = f"{interval_ms // 1000} seconds"
    ok = (F.col("symbol").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull()
          & F.col("trade_id").isNotNull())
    t = trades.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    t = t.withColumns({"_ok": ok, "_trade": F.when(ok, F.col("trade_id")), "_ms": F.unix_millis("timestamp")})
    # Incomplete messages form a group of their own for each symbol. It goes by an aggregate
    # flag, as a filter on the columns themselves would be moved below the watermark.
    first = F.min_by(F.struct("price", "quantity", "is_buyer_maker", "_ms"), F.struct("partition", "offset"))
    t = t.groupBy("symbol", "_trade", F.window("timestamp", length).alias("w")).agg(first.alias("_t"), F.max("_ok").alias("_ok"))
    t = t.where("_ok").select("symbol", "_trade", "w", "_t.*")
    order, taker = F.struct("_ms", "_trade"), F.col("is_buyer_maker") == F.lit(False)
    g = t.groupBy("symbol", F.window("w", length).alias("w")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("quantity").alias("volume"),
        F.sum(F.col("price") * F.col("quantity")).alias("quote_asset_volume"),
        F.count("price").alias("number_of_trades"),
        F.coalesce(F.sum(F.when(taker, F.col("quantity"))), F.lit(0.0)).alias("taker_buy_base_asset_volume"),
        F.coalesce(F.sum(F.when(taker, F.col("price") * F.col("quantity"))), F.lit(0.0)).alias(
            "taker_buy_quote_asset_volume"),
    )
    return g.select(
        "symbol",
        F.unix_millis("w.start").alias("open_time"),
        *CANDLE_OUTPUT[2:7],
        (F.unix_millis("w.end") - F.lit(1)).alias("close_time"),
        *CANDLE_OUTPUT[8:12],
        F.lit(interval_label(interval_ms)).alias("interval"),
    )


def run_stream_candles(spark: SparkSession, source: TopicSource, candle_dir: str, checkpoint: str,
                       interval_ms: int = INTERVAL_MS["4h"], delay: str = "10 minutes", available_now: bool = True):
    c = closed_candles(trade_stream(spark, source), interval_ms, delay)
    w = c.writeStream.format("parquet").outputMode("append").option("path", candle_dir).option(
        "checkpointLocation", checkpoint)
    return _run(w, available_now)


def silences(trades: DataFrame, silence_ms: int = 3_600_000, delay: str = "10 minutes") -> DataFrame:
    """One alert for each time a symbol stops trading for ``silence_ms``, once the watermark has passed that.

    A symbol's trades less than that apart form a session, which ends in a silence. Messages
    without a symbol still advance the watermark, in a group of their own that gives no alert.
    """
    t = trades.where(F.col("timestamp").isNotNull()).withWatermark("timestamp", delay)
    # a microsecond less, so that a trade at the very end of a silence does not undo it
    session = F.session_window("timestamp", f"{silence_ms * 1000 - 1} microseconds")
    s = t.groupBy(F.lower("symbol").alias("symbol"), session).agg(
        F.max("timestamp").alias("silent_from"), F.max(F.col("symbol").isNotNull()).alias("_keyed"))
    alert = F.timestamp_micros(F.unix_micros("silent_from") + F.lit(silence_ms * 1000))
    return s.where(F.col("_keyed")).select("symbol", "silent_from", alert.alias("alert_time"))


def run_silence_alerts(spark: SparkSession, source: TopicSource, out_dir: str, checkpoint: str,
                       silence_ms: int = 3_600_000, delay: str = "10 minutes", available_now: bool = True):
    """Append an alert to ``out_dir`` when a symbol has stopped trading."""
    w = silences(trade_stream(spark, source), silence_ms, delay).writeStream.format("parquet").outputMode("append")
    return _run(w.option("path", out_dir).option("checkpointLocation", checkpoint), available_now)


def run_stream_dedup(spark: SparkSession, source: TopicSource, out_dir: str, checkpoint: str,
                     delay: str = "10 minutes", available_now: bool = True):
    """Append each trade's first copy to ``out_dir`` and drop the copies sent again later.

    The first copy is the earliest in the topic, also among copies that arrive together.
    A batch is compared with the trades that earlier ones appended, as far as these lie within
    twice ``delay`` of the latest trade. Beside the checkpoint is only a list of the batches that
    reach into that stretch, so no trade is written twice. Messages without a trade time are
    placed by the time they were written to the topic.
    """
    use_utc(spark)
    event = F.coalesce(instant(F.col("timestamp")), F.col("message_time"))
    decoded = decode_trades(source.read(spark)).withColumn("event_time", event)
    trade = ["symbol", "trade_id"]

    def sink(batch: DataFrame, batch_id: int):
        session = batch.sparkSession
        new, written = earliest_trade_copies(batch, "event_time"), f"{out_dir}/batch={batch_id}"

        def recent(time: str, batches: list) -> str:
            return f"{time} >= timestamp_micros({max(b.newest for b in batches)}) - INTERVAL {delay} * 2"

        # the two lists take turns, so a batch that is replayed finds what it found before
        held = session.read.parquet(f"{checkpoint}/held/{(batch_id - 1) % 2}").collect() if batch_id else []
        if held:
            seen = session.read.parquet(*[f"{out_dir}/batch={b.batch}" for b in held]).where(recent("event_time", held))
            new = new.join(seen.select(*trade), trade, "left_anti")
        new.drop("partition", "offset").write.mode("overwrite").parquet(written)
        newest = session.read.parquet(written).agg(F.max(F.unix_micros("event_time")).alias("newest"))
        held += newest.where("newest is not null").select(F.lit(batch_id).cast("long").alias("batch"), "newest").collect()
        listed = session.createDataFrame(held, "batch long, newest long")
        if held:
            listed = listed.where(recent("timestamp_micros(newest)", held))
        listed.coalesce(1).write.mode("overwrite").parquet(f"{checkpoint}/held/{batch_id % 2}")

    return _run(decoded.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint), available_now)


def run_publish_trades(frames: DataFrame, watchlist: DataFrame, topic: str, checkpoint: str, fmt: str = "parquet",
                       sink_options: dict | None = None, available_now: bool = True, every: str | None = None):
    """Publish the tracked symbols' trades of a stream of exchange frames to the trade topic as they arrive.

    ``topic`` is a folder, or a topic's name with ``fmt='kafka'``. Frames that are not
    complete trade events are dropped.
    """
    messages = trade_messages_of(keep_tracked(normalize_trades(frames), watchlist))
    w = messages.writeStream.format(fmt).outputMode("append").options(**(sink_options or {})).option(
        "topic" if fmt == "kafka" else "path", topic).option("checkpointLocation", checkpoint)
    return _run(w, available_now, every)


def run_trade_source(spark: SparkSession, source: TopicSource, out_dir: str, checkpoint: str,
                     available_now: bool = True):
    """Copy the raw topic, as text, to ``out_dir``: every message exactly once."""
    m = raw_messages(source.read(spark))
    w = m.writeStream.format("parquet").outputMode("append").option("path", out_dir).option(
        "checkpointLocation", checkpoint)
    return _run(w, available_now)


def run_stream_quarantine(spark: SparkSession, source: TopicSource, out_dir: str, checkpoint: str,
                          available_now: bool = True):
    """Valid trades to ``out_dir/clean``, the rest with a reason to ``out_dir/quarantine``.

    Each micro-batch overwrites its own ``batch=<id>`` folder, so a batch replayed
    after a failure neither loses nor repeats messages. The messages are read once for each
    table: kept for both, their decoded text would be many times larger than the topic.
    """
    use_utc(spark)
    judged = message_status(decode_trades(source.read(spark)))

    def sink(batch: DataFrame, batch_id: int):
        batch.where(F.col("status") == "valid").select("partition", "offset", "key", *TRADE_FIELDS).write.mode(
            "overwrite").parquet(f"{out_dir}/clean/batch={batch_id}")
        batch.where(F.col("status") == "quarantined").select(
            "partition", "offset", "message_time", "reason", "raw_value").write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch={batch_id}")

    w = judged.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def run_console_bars(spark: SparkSession, source: TopicSource, log_dir: str, checkpoint: str,
                     duration: str = "1 minute", available_now: bool = True):
    """Live bars in update mode: each trigger prints all its changed bars, untruncated, with
    the batch id to the view at ``log_dir`` (no watermark: a late trade revises its bar).

    Executors write the view, so no trigger's rows pass through the driver.
    """
    t = trade_stream(spark, source)
    bars = time_bars(t, duration)

    def sink(batch: DataFrame, batch_id: int):
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{log_dir}/batch={batch_id}")

    w = bars.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def last_printed(log: DataFrame) -> DataFrame:
    """The last printed version of every bar in a console log."""
    cols = [c for c in BAR_COLUMNS if c not in ("symbol", "window_start")]
    return log.groupBy("symbol", "window_start").agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("_b")).select("symbol", "window_start", "_b.*").select(
        *BAR_COLUMNS)


@dataclass(frozen=True)
class PipelinePaths:
    """Folders of the whole streaming job: one checkpoint per query, plus sinks."""

    root: str

    @property
    def bars(self):
        return f"{self.root}/bars"

    @property
    def features_topic(self):
        return f"{self.root}/features_topic"

    @property
    def console(self):
        return f"{self.root}/console"

    @property
    def features_table(self):
        return f"{self.root}/features"

    def checkpoint(self, query: str):
        return f"{self.root}/checkpoints/{query}"


def publish_features(bars: DataFrame, paths: PipelinePaths, preset: Preset = Preset(), labelled: bool = False,
                     console: bool = False, fmt: str = "parquet", available_now: bool = True, query: str = "features",
                     sink_options: dict | None = None, every: str | None = None,
                     also: Callable[[DataFrame, int], None] | None = None):
    """A stream of closed bars -> per-symbol state -> fan-out.

    Every micro-batch is written as keyed JSON to the features topic, as rows to the
    features table (each batch to its own folder, so a replay is idempotent) and,
    with ``console``, all its changed rows are printed as lines of JSON to the console view. All
    three are compressed: the text of a row is many times longer than its numbers.
    ``also`` gets each micro-batch of features and its id.
    """
    mode = "update" if console else "append"  # the console shows changed rows; a topic only grows
    feats = stream_features(bars, preset, labelled, mode)

    def sink(batch: DataFrame, batch_id: int):
        table = f"{paths.features_table}/batch={batch_id}"
        batch.write.mode("overwrite").parquet(table, compression="zstd")
        batch = batch.sparkSession.read.schema(batch.schema).parquet(table)  # the state is gone through only once
        if console:
            batch.write.mode("overwrite").json(f"{paths.console}/batch={batch_id}", compression="gzip")
        msgs = encode_records(batch)
        if fmt == "kafka":
            msgs.write.format("kafka").options(**(sink_options or {})).option("topic", paths.features_topic).save()
        else:
            msgs.write.mode("overwrite").parquet(f"{paths.features_topic}/batch={batch_id}", compression="zstd")
        if also:
            also(batch, batch_id)

    w = feats.writeStream.outputMode(mode).foreachBatch(sink).option(
        "checkpointLocation", paths.checkpoint(query))
    return _run(w, available_now, every)


def run_features(spark: SparkSession, bar_dir: str, paths: PipelinePaths, *args, **options):
    """Second query: the bar table as a stream, enriched and published as ``publish_features`` says."""
    return publish_features(table_stream(spark, bar_dir, BAR_SCHEMA), paths, *args, **options)


def warm_up(spark: SparkSession, stored: DataFrame, paths: PipelinePaths, preset: Preset = Preset(), query: str = "features"):
    """Prepare the state of a feature query that has not run yet with bars stored earlier.

    The query takes in the stored bars, one for each symbol and start, without publishing
    anything. Started again by ``run_features``, it goes on from there: a bar at or before its
    symbol's last stored one is ignored, and symbols without stored bars start cold.
    """
    by_date = stored.select(*BAR_COLUMNS).withColumn("date", F.to_date("window_start"))
    by_date.write.partitionBy("date").parquet(paths.bars)
    feats = stream_features(table_stream(spark, paths.bars, BAR_SCHEMA), preset)
    return _run(feats.writeStream.outputMode("append").format("noop").option("checkpointLocation", paths.checkpoint(query)))


def candle_bars(spark: SparkSession, candle_dir: str) -> DataFrame:
    """The candle table as a stream of bars, with the close as the price."""
    c = table_stream(spark, candle_dir, CANDLE_SCHEMA)
    opened = instant(F.col("open_time"))
    return c.select("symbol", opened.alias("window_start"), instant(F.col("close_time") + 1).alias("window_end"),
                    F.col("close").alias("price"), "volume", opened.alias("timestamp"))


def decode_forecasts(messages: DataFrame) -> DataFrame:
    """The forecasts in the messages of the prediction topic."""
    schema = "symbol string, open_time bigint, timestamp timestamp, price double, predicted_pct_change_1 double"
    return messages.select(F.from_json(F.col("value").cast("string"), schema).alias("p")).select("p.*")


def run_forecast_outcomes(spark: SparkSession, topic_dir: str, candle_dir: str, out_dir: str, checkpoint: str,
                          available_now: bool = True, every: str | None = None):
    """Append each published forecast to ``out_dir`` with its outcome, once its symbol's next candle has closed."""
    forecasts = decode_forecasts(table_stream(spark, topic_dir, StructType([StructField("value", StringType())])))
    w = forecast_outcomes(forecasts, table_stream(spark, candle_dir, CANDLE_SCHEMA)).writeStream.format("parquet")
    return _run(w.outputMode("append").option("path", out_dir).option("checkpointLocation", checkpoint), available_now, every)


def run_pipeline(spark: SparkSession, source: TopicSource, paths: PipelinePaths, duration: str = "1 minute",
                 delay: str = "10 minutes", preset: Preset = Preset(), labelled: bool = False,
                 console: bool = True):
    """The whole streaming job: trade topic -> closed bars -> features -> sinks."""
    run_stream_bars(spark, source, paths.bars, paths.checkpoint("bars"), duration, delay)
    run_features(spark, paths.bars, paths, preset, labelled, console)


def start_pipeline(spark: SparkSession, source: TopicSource, paths: PipelinePaths, every: str = "1 minute",
                   duration: str = "1 minute", delay: str = "10 minutes", preset: Preset = Preset(),
                   labelled: bool = False, console: bool = True, fmt: str = "parquet",
                   sink_options: dict | None = None):
    """Start the streaming job on a live feed: both queries keep running, triggered every
    ``every``, each from its own checkpoint. Returns (bars query, features query).

    The bar query processes what is already available before the feature query starts,
    so the bar table exists when the feature query first lists it.
    """
    bars_query = run_stream_bars(spark, source, paths.bars, paths.checkpoint("bars"), duration, delay, every=every)
    bars_query.processAllAvailable()
    features_query = run_features(spark, paths.bars, paths, preset, labelled, console, fmt,
                                  sink_options=sink_options, every=every)
    return bars_query, features_query


def read_features(spark: SparkSession, paths: PipelinePaths, preset: Preset = Preset(), labelled: bool = False) -> DataFrame:
    """Rows written to the features table, keeping the last write per (symbol, window_start)."""
    f = sink_rows(spark, paths.features_table, feature_schema(preset, labelled).add("batch", LongType()))
    cols = [c for c in f.columns if c not in ("symbol", "window_start", "batch")]
    by_bar = f.groupBy("symbol", "window_start")
    if by_bar.count().where("count > 1").isEmpty():
        return f.drop("batch")  # the rule; whole rows are regrouped only where a bar was written twice
    latest = by_bar.agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_r"))
    return latest.select("symbol", "window_start", "_r.*").select(*[c for c in f.columns if c != "batch"])


def run_bar_store_upsert(spark: SparkSession, source: TopicSource, store_dir: str, out_dir: str,
                         duration: str = "1 minute", delay: str = "10 minutes", available_now: bool = True):
    """Upsert every micro-batch of closed bars into the stored bar table.

    The table is a base (the stored bars) plus one folder of new bars per micro-batch,
    overwritten by a replay of the same batch, so every upsert is idempotent; reading
    it resolves each (symbol, window_start) to its newest version.
    """
    bars = closed_bars(trade_stream(spark, source), duration, delay)

    def sink(batch: DataFrame, batch_id: int):
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/updates/batch={batch_id}")

    w = bars.writeStream.outputMode("append").foreachBatch(sink).option(
        "checkpointLocation", f"{out_dir}/checkpoint")
    return _run(w, available_now)


def upserted_table(spark: SparkSession, store: DataFrame, out_dir: str) -> DataFrame:
    """The current bar table: stored latest versions overlaid by every upserted batch."""
    updates = sink_rows(spark, f"{out_dir}/updates", BAR_SCHEMA_WITH_BATCH).drop("batch")
    latest_new = updates.groupBy("symbol", "window_start").agg(
        F.max_by(F.struct(*[c for c in BAR_COLUMNS if c not in ("symbol", "window_start")]), F.col("batch_id")).alias("_n")
    ).select("symbol", "window_start", "_n.*")
    return merge_bars(latest_bar_versions(store), latest_new)

