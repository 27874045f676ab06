"""Streaming jobs equal their batch definitions, across micro-batch splits and restarts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import series_frame
from tickwise.operators.bars import time_bars
from tickwise.operators.indicators import Preset, Series, add_all_features
from tickwise.schemas import BAR_COLUMNS, BAR_SCHEMA, CANDLE_SCHEMA, NON_LABEL_FEATURES
from tickwise.session import new_work_dir
from tickwise.sources.topics import decode_trades, with_event_time
from tickwise.streaming.incremental import FeatureState
from tickwise.streaming.jobs import (
    PipelinePaths,
    TopicSource,
    read_features,
    run_features,
    run_stream_bars,
)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_incremental_state_equals_batch(spark):
    rng = random.Random(8)
    prices = [None if rng.random() < 0.02 else rng.uniform(0, 20) for _ in range(400)]
    prices[5] = 0.0
    batch = add_all_features(series_frame(spark, prices), labels=True).orderBy("timestamp").collect()
    state = FeatureState(Preset())
    saved = None
    for i, (x, row) in enumerate(zip(prices, batch)):
        if i % 37 == 0:
            state = FeatureState(Preset(), saved) if saved else state
        got = state.step(x)
        saved = state.dump()
        for name, value in got.items():
            assert _close(value, row[name]), (i, name, value, row[name])


@pytest.mark.parametrize("missing", [0, 0.02, 0.3])
def test_bars_taken_together_equal_bars_taken_one_by_one(missing):
    rng = random.Random(3)
    prices = [None if rng.random() < missing else rng.choice([0.0, 5.0, rng.uniform(0, 20)]) for _ in range(500)]
    single, saved, start = FeatureState(Preset()), None, 0
    for size in (1, 2, 90, 7, 400):
        together = FeatureState(Preset(), saved)
        part = prices[start : start + size]
        found = together.steps([float("nan") if x is None else x for x in part])
        for i, x in enumerate(part):
            assert single.step(x) == {name: None if v[i] != v[i] else v[i] for name, v in found.items()}
        saved, start = together.dump(), start + size
        assert saved == single.dump()


def _bar_rows(rng, symbols=("a", "b", "c"), n=120):
    t0 = dt.datetime(2026, 5, 1)
    rows = []
    for s in symbols:
        t = t0
        for _ in range(n):
            t += dt.timedelta(minutes=rng.choice([1, 1, 1, 2, 5]))
            p = None if rng.random() < 0.02 else rng.uniform(1, 10)
            rows.append((s, t, t + dt.timedelta(minutes=1), p, rng.uniform(0, 3), t))
    return rows


def test_stream_features_skip_old_bars_across_restarts(spark):
    rows = _bar_rows(random.Random(22))
    work = new_work_dir(spark, "test-stream-features")
    paths = PipelinePaths(f"{work}/pipe")
    for k in range(4):
        chunk = rows[k::4]
        spark.createDataFrame(chunk, BAR_SCHEMA).orderBy(F.rand(k)).write.mode("append").parquet(f"{work}/bars")
        run_features(spark, f"{work}/bars", paths)
    got = read_features(spark, paths)
    # later chunks hold bars older than a symbol's last processed bar; those are skipped, so
    # the result is the batch preset over the bars the stream accepted, in time order
    accepted = spark.read.parquet(paths.features_table).select(*BAR_COLUMNS)
    expected = add_all_features(accepted, labels=False)
    a = {(r.symbol, r.window_start): r for r in got.collect()}
    b = {(r.symbol, r.window_start): r for r in expected.collect()}
    assert a.keys() == b.keys() and len(a) > len(rows) // 4
    for key in a:
        for c in NON_LABEL_FEATURES:
            assert _close(a[key][c], b[key][c]), (key, c)


@pytest.mark.parametrize("labelled", [False, True])
def test_stream_features_in_order_equal_batch(spark, labelled):
    rows = _bar_rows(random.Random(5))
    work = new_work_dir(spark, "test-stream-order")
    rows.sort(key=lambda r: r[1])
    paths = PipelinePaths(f"{work}/pipe")
    for k in range(3):
        part = rows[k * len(rows) // 3:(k + 1) * len(rows) // 3]
        spark.createDataFrame(part, BAR_SCHEMA).orderBy(F.rand(k)).write.mode("append").parquet(f"{work}/bars")
        run_features(spark, f"{work}/bars", paths, Preset(), labelled)
    got = {(r.symbol, r.window_start): r for r in read_features(spark, paths).collect()}
    batch = add_all_features(spark.createDataFrame(rows, BAR_SCHEMA), labels=labelled)
    if labelled:
        last = batch.groupBy("symbol").agg(F.max("timestamp").alias("_last"))
        batch = batch.join(last, "symbol").where(F.col("timestamp") < F.col("_last")).drop("_last")
    expected = {(r.symbol, r.window_start): r for r in batch.collect()}
    cols = NON_LABEL_FEATURES + (["target_price_1", "target_pct_change_1", "target_direction_1"] if labelled else [])
    assert got.keys() == expected.keys()
    for key in got:
        for c in cols:
            assert _close(got[key][c], expected[key][c]), (key, c)


def _envelope_rows(rng, n=600):
    t0 = dt.datetime(2026, 5, 1)
    out = []
    for i in range(n):
        sym = rng.choice(["aaa", "bbb"])
        t = t0 + dt.timedelta(seconds=i * 7)
        ts = int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        value = ('{"symbol": "%s", "price": %.4f, "quantity": %.3f, "timestamp": %d, "trade_id": %d, '
                 '"is_buyer_maker": %s}' % (sym, rng.uniform(1, 2), rng.uniform(0, 1), ts, i, "true"))
        out.append((bytearray(sym.encode()), bytearray(value.encode()), "market_trades", 0, i, t, 0))
    return out


def test_stream_bars_restart_equals_uninterrupted(spark):
    rng = random.Random(4)
    rows = _envelope_rows(rng)
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    work = new_work_dir(spark, "test-stream-bars")
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], schema).coalesce(1).write.parquet(f"{work}/src")
    src = TopicSource(f"{work}/src", file_glob="*.parquet", max_files_per_trigger=1)
    run_stream_bars(spark, src, f"{work}/bars", f"{work}/ck")
    spark.createDataFrame(rows[half:], schema).coalesce(1).write.mode("append").parquet(f"{work}/src")
    run_stream_bars(spark, src, f"{work}/bars", f"{work}/ck")
    restarted = spark.read.parquet(f"{work}/bars")
    run_stream_bars(spark, src, f"{work}/bars2", f"{work}/ck2")
    straight = spark.read.parquet(f"{work}/bars2")
    assert sorted(restarted.collect()) == sorted(straight.collect())
    trades = with_event_time(decode_trades(spark.createDataFrame(rows, schema)))
    m = trades.agg(F.max("timestamp")).first()[0]
    batch = time_bars(trades).where(F.col("window_end") <= F.lit(m - dt.timedelta(minutes=10)))
    a = {(r.symbol, r.window_start): r for r in restarted.select(*BAR_COLUMNS).collect()}
    b = {(r.symbol, r.window_start): r for r in batch.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key].window_end == b[key].window_end
        assert _close(a[key].price, b[key].price) and _close(a[key].volume, b[key].volume)


def test_stream_dedup_equals_batch_without_late_copies(spark):
    from tickwise.operators.dedup import earliest_trade_copies
    from tickwise.streaming.jobs import run_stream_dedup

    rng = random.Random(6)
    rows = _envelope_rows(rng, 400)
    # re-send some trades a little later, as a faulty producer would (made up for the test)
    resent = [(k, v, "market_trades", 1, 1000 + i, t + dt.timedelta(seconds=3), 0)
              for i, (k, v, _, _, _, t, _) in enumerate(rows[::9])]
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    work = new_work_dir(spark, "test-stream-dedup")
    spark.createDataFrame(rows + resent, schema).write.parquet(f"{work}/src")
    src = TopicSource(f"{work}/src", file_glob="*.parquet")
    run_stream_dedup(spark, src, f"{work}/out", f"{work}/ck")
    got = spark.read.parquet(f"{work}/out")
    expected = earliest_trade_copies(decode_trades(spark.createDataFrame(rows + resent, schema)))
    key = ["symbol", "trade_id", "price", "quantity", "timestamp", "is_buyer_maker"]
    assert got.count() == len(rows)
    assert sorted(got.select(*key).collect()) == sorted(expected.select(*key).collect())


@pytest.mark.parametrize("files", [1, 2])
def test_stream_dedup_keeps_the_first_of_differing_copies(spark, files):
    from tickwise.streaming.jobs import run_stream_dedup

    # made up for the test: copies whose prices differ, so that it shows which one was kept
    t0 = dt.datetime(2026, 5, 1)
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    work = new_work_dir(spark, "test-first-copy")
    for part, price in enumerate((1.0, 2.0)):
        rows = []
        for copy in (1, 0):  # the later copy comes first in the file
            for i in range(200):
                ms = 1777593600000 + i * 1000
                value = (f'{{"symbol":"aaa","price":{price + copy / 10},"quantity":1.0,"timestamp":{ms},'
                         f'"trade_id":{i},"is_buyer_maker":true}}')
                at = t0 + dt.timedelta(seconds=i + 2 * part + copy)
                rows.append((b"aaa", value.encode(), "market_trades", part, copy * 1000 + i, at, 0))
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/src")
    src = TopicSource(f"{work}/src", file_glob="*.parquet", max_files_per_trigger=files)
    run_stream_dedup(spark, src, f"{work}/out", f"{work}/ck")
    got = spark.read.parquet(f"{work}/out")
    assert got.count() == 200 and got.where("price <> 1.0").isEmpty()


def test_every_complete_candle_is_predicted_once(spark, sf001):
    from tickwise.plans.models import model_inputs
    from tickwise.streaming import queries

    key = ["symbol", "open_time", "timestamp", "price"]
    expected = model_inputs(queries.stream_candle_features_job(spark, sf001), "symbol", "open_time", "timestamp").select(key)
    found = queries.stream_predictions_job(spark, sf001)
    assert expected.count() == found.count() > 0
    assert found.select(key).exceptAll(expected).isEmpty()
    assert found.where("predicted_pct_change_1 is null or abs(predicted_pct_change_1) > 1e6").isEmpty()


def test_stream_upsert_is_idempotent_and_matches_batch_merge(spark):
    from tickwise.plans.store import merge_bars
    from tickwise.streaming.jobs import run_bar_store_upsert, upserted_table

    rng = random.Random(7)
    rows = _envelope_rows(rng, 500)
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    work = new_work_dir(spark, "test-stream-upsert")
    spark.createDataFrame(rows, schema).write.parquet(f"{work}/src")
    t0 = dt.datetime(2026, 5, 1)
    m = dt.timedelta(minutes=1)
    store = spark.createDataFrame(
        [("aaa", t0 + i * m, t0 + (i + 1) * m, 1.0, 1.0, t0 + i * m, 1, t0) for i in range(0, 90, 3)]
        + [("zzz", t0, t0 + m, None, 2.0, t0, 4, t0)],
        BAR_SCHEMA.simpleString().replace("struct<", "").rstrip(">").replace(":", " ")
        + ", batch_id long, written_at timestamp")
    src = TopicSource(f"{work}/src", file_glob="*.parquet")
    run_bar_store_upsert(spark, src, f"{work}/store", work)
    first = sorted(upserted_table(spark, store, work).collect())
    # replay the last micro-batch's write, as a restart after a failed commit would
    updates = spark.read.parquet(f"{work}/updates")
    last = updates.agg(F.max("batch")).first()[0]
    updates.where(F.col("batch") == last).drop("batch").write.mode("overwrite").parquet(
        f"{work}/replay")
    spark.read.parquet(f"{work}/replay").write.mode("overwrite").parquet(f"{work}/updates/batch={last}")
    assert sorted(upserted_table(spark, store, work).collect()) == first
    closed = spark.read.parquet(f"{work}/updates").drop("batch", "batch_id")
    expected = sorted(merge_bars(store, closed).collect())
    assert [tuple(r) for r in first] == [tuple(r) for r in expected]


def test_started_pipeline_keeps_running_and_matches_the_batch_run(spark):
    from tickwise.streaming.jobs import run_pipeline, start_pipeline

    rows = _envelope_rows(random.Random(9), 500)
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    work = new_work_dir(spark, "test-start-pipeline")
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], schema).write.parquet(f"{work}/src")
    src = TopicSource(f"{work}/src", file_glob="*.parquet")
    live = PipelinePaths(f"{work}/live")
    bars_q, feats_q = start_pipeline(spark, src, live, every="1 second", console=False)
    try:
        feats_q.processAllAvailable()
        spark.createDataFrame(rows[half:], schema).write.mode("append").parquet(f"{work}/src")
        bars_q.processAllAvailable()
        feats_q.processAllAvailable()
        assert bars_q.isActive and feats_q.isActive
    finally:
        bars_q.stop()
        feats_q.stop()
    got = {(r.symbol, r.window_start) for r in read_features(spark, live).collect()}
    batch = PipelinePaths(f"{work}/batch")
    run_pipeline(spark, src, batch, console=False)
    expected = {(r.symbol, r.window_start) for r in read_features(spark, batch).collect()}
    assert got and got <= expected


def test_stream_bar_table_is_pruned_by_date(spark):
    rows = _envelope_rows(random.Random(12), 300)
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    work = new_work_dir(spark, "test-bar-dates")
    spark.createDataFrame(rows, schema).write.parquet(f"{work}/src")
    run_stream_bars(spark, TopicSource(f"{work}/src", file_glob="*.parquet"), f"{work}/bars", f"{work}/ck")
    day = spark.read.parquet(f"{work}/bars").where(F.col("date") == F.lit("2026-05-01").cast("date"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert day.count() == spark.read.parquet(f"{work}/bars").count() > 0


@pytest.mark.parametrize("messages", [0, 1])
def test_streams_without_a_closed_bar_give_no_rows(spark, messages):
    from tickwise.streaming import queries

    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    root = new_work_dir(spark, "test-no-closed-bar")
    rows = _envelope_rows(random.Random(1), messages)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/trade_envelopes.parquet")
    features = [*BAR_COLUMNS, *NON_LABEL_FEATURES]
    for job, columns in (
        (queries.stream_bars_job, BAR_COLUMNS),
        (queries.stream_candles_job, CANDLE_SCHEMA.names),
        (queries.stream_features_job, features),
        (queries.stream_labelled_features_job, [*BAR_COLUMNS, *Preset().feature_names(True)]),
        (queries.stream_trades_to_features_job, features),
        (queries.feature_sink_job, ["key", "value"]),
    ):
        got = job(spark, root)
        assert (got.columns, got.count()) == (list(columns), 0), job.__name__


@pytest.mark.parametrize("files", [1, 2])
def test_streamed_candles_take_the_first_of_differing_copies(spark, files):
    from tickwise.operators.bars import ohlcv_candles
    from tickwise.streaming.jobs import run_stream_candles

    # made up for the test: copies whose prices differ, so that it shows which one was counted
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    rng, rows = random.Random(9), []
    for offset, i in enumerate([j for i in range(0, 600, 20) for j in [*range(i, i + 20)] * 2]):
        ms = 1777593600000 + i * 60_000
        value = f'{{"symbol":"aaa","price":{rng.uniform(1, 2):.4f},"quantity":{rng.random():.3f},"timestamp":{ms},"trade_id":{i},"is_buyer_maker":{"true" if i % 3 else "false"}}}'
        rows.append((b"aaa", value.encode(), "market_trades", 0, offset, dt.datetime(2026, 5, 1) + dt.timedelta(seconds=i * 60), 0))
    work = new_work_dir(spark, "test-candle-copies")
    for part in (rows[:510][::-1], rows[510:][::-1]):  # the cut lies between copies
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{work}/src")
    run_stream_candles(spark, TopicSource(f"{work}/src", file_glob="*.parquet", max_files_per_trigger=files), f"{work}/out", f"{work}/ck")
    closed = ohlcv_candles(decode_trades(spark.createDataFrame(rows, schema))).where("close_time < 1777593600000 + 589 * 60000")
    got, expected = (sorted(df.select(CANDLE_SCHEMA.names).collect()) for df in (spark.read.parquet(f"{work}/out"), closed))
    assert len(got) == len(expected) == 2
    for a, b in zip(got, expected):
        assert all(_close(x, y) if isinstance(y, float) else x == y for x, y in zip(a, b))


def test_a_warm_start_goes_on_from_the_stored_bars(spark):
    from tickwise.streaming.jobs import run_pipeline, warm_up

    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    rows, since = _envelope_rows(random.Random(5), 900), dt.datetime(2026, 5, 1, 0, 30)
    stored = [b for b in _bar_rows(random.Random(6), ("aaa", "old"), 60) if b[1] < dt.datetime(2026, 5, 1, 0, 40)]
    work = new_work_dir(spark, "test-warm-start")
    paths = PipelinePaths(f"{work}/pipe")
    warm_up(spark, spark.createDataFrame(stored, BAR_SCHEMA), paths)
    source = TopicSource(f"{work}/src", file_glob="*.parquet", since=since)
    for part in (rows[:600], rows[600:]):  # the job is stopped and started again in between
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{work}/src")
        run_pipeline(spark, source, paths, console=False)
    got = {(r.symbol, r.window_start): r for r in read_features(spark, paths).collect()}

    new = [m for m in rows if m[5] > since]
    bars = time_bars(with_event_time(decode_trades(spark.createDataFrame(new, schema)))).select(*BAR_COLUMNS)
    last = {s: max(b[1] for b in stored if b[0] == s) for s in ("aaa", "old")}
    closed = [tuple(b) for b in bars.collect() if b.window_end <= new[-1][5] - dt.timedelta(minutes=10)]
    closed = [b for b in closed if b[0] not in last or b[1] > last[b[0]]]
    series = Series(("symbol",), ("timestamp",), "price")
    batch = add_all_features(spark.createDataFrame(stored + closed, BAR_SCHEMA), series).collect()
    expected = {(r.symbol, r.window_start): r for r in batch if tuple(r)[:2] in {b[:2] for b in closed}}
    assert got.keys() == expected.keys() and {k[0] for k in got} == {"aaa", "bbb"}
    for key, row in got.items():
        assert all(_close(row[c], expected[key][c]) for c in NON_LABEL_FEATURES), key


def test_published_text_is_compressed(spark):
    work = new_work_dir(spark, "test-published-text")
    paths = PipelinePaths(f"{work}/pipe")
    spark.createDataFrame(_bar_rows(random.Random(5)), BAR_SCHEMA).write.parquet(f"{work}/bars")
    run_features(spark, f"{work}/bars", paths, console=True)
    printed = spark.read.json(paths.console)
    assert printed.count() == read_features(spark, paths).count() == 360
    assert all(f.endswith(".json.gz") for f in printed.inputFiles())
    assert all(f.endswith(".zstd.parquet") for f in spark.read.parquet(paths.features_topic).inputFiles())


def test_quarantine_keeps_no_copy_of_the_messages(spark, sf001, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    from tickwise.streaming.queries import stream_trade_quarantine_job

    held = []
    monkeypatch.setattr(DataFrame, "persist", lambda df, *_: held.append(df) or df)
    assert stream_trade_quarantine_job(spark, sf001).count() > 0 and not held
