"""Deduplication, upserts, gaps and lateness against brute-force versions."""

import datetime as dt
import random


from tickwise.operators.dedup import earliest_trade_copies, latest_bar_versions, most_complete_candles
from tickwise.operators.gaps import bar_gaps, candle_gaps, session_coverage
from tickwise.operators.lateness import lateness
from tickwise.plans.store import merge_bars

T = dt.datetime(2026, 5, 1)


def test_earliest_trade_copy(spark):
    rows = [("ABC", 1, 1.0, T + dt.timedelta(seconds=5), 0, 10), ("abc", 1, 2.0, T, 3, 1),
            ("abc", 1, 3.0, T, 2, 9), ("abc", 2, None, T, 0, 1), (None, 3, 1.0, T, 0, 2), ("abc", None, 1.0, T, 0, 3)]
    df = spark.createDataFrame(
        [(s, i, p, 1.0, 5, True, m, part, off) for s, i, p, m, part, off in rows],
        "symbol string, trade_id long, price double, quantity double, timestamp long, is_buyer_maker boolean, "
        "message_time timestamp, partition int, offset long")
    got = {(r.symbol, r.trade_id): (r.price, r.partition, r.offset) for r in earliest_trade_copies(df).collect()}
    assert got == {("abc", 1): (3.0, 2, 9), ("abc", 2): (None, 0, 1)}


def test_most_complete_candle(spark):
    base = dict(open=1.0, high=1.0, low=1.0, close=1.0, volume=1.0, close_time=2, quote_asset_volume=1.0,
                taker_buy_base_asset_volume=1.0, taker_buy_quote_asset_volume=1.0)
    rows = [
        dict(base, symbol="a", interval="4h", open_time=1, number_of_trades=None, message_time=T, partition=0, offset=1),
        dict(base, symbol="a", interval="4h", open_time=1, number_of_trades=5, message_time=T, partition=0, offset=2),
        dict(base, symbol="a", interval="4h", open_time=1, number_of_trades=5, message_time=T + dt.timedelta(1),
             partition=0, offset=0),
        dict(base, symbol="a", interval="4h", open_time=2, number_of_trades=None, message_time=T, partition=1, offset=0),
        dict(base, symbol="a", interval="4h", open_time=2, number_of_trades=None, message_time=T, partition=2, offset=0),
        dict(base, symbol=None, interval="4h", open_time=3, number_of_trades=9, message_time=T, partition=0, offset=7),
    ]
    df = spark.createDataFrame(rows)
    got = {r.open_time: (r.partition, r.offset) for r in most_complete_candles(df).collect()}
    assert got == {1: (0, 0), 2: (2, 0)}


def _bars(spark, rows, extra=""):
    return spark.createDataFrame(rows, "symbol string, window_start timestamp, window_end timestamp, price double, "
                                       "volume double, timestamp timestamp" + extra)


def test_latest_versions_and_upsert(spark):
    m = dt.timedelta(minutes=1)
    stored = _bars(spark, [
        ("a", T, T + m, 1.0, 1.0, T, 1, T), ("a", T, T + m, 2.0, 2.0, T, 2, T), ("a", T, T + m, 2.0, 2.0, T, 2, T),
        ("a", T + m, T + 2 * m, None, 5.0, T + m, 1, T), ("b", T, T + m, 7.0, 7.0, T, 1, T),
    ], ", batch_id long, written_at timestamp")
    latest = {(r.symbol, r.window_start): (r.price, r.batch_id) for r in latest_bar_versions(stored).collect()}
    assert latest == {("a", T): (2.0, 2), ("a", T + m): (None, 1), ("b", T): (7.0, 1)}
    new = _bars(spark, [("a", T + m, T + 2 * m, 9.0, 9.0, T + m), ("c", T, T + m, 3.0, 3.0, T)])
    merged = {(r.symbol, r.window_start): (r.price, r.source) for r in merge_bars(stored, new).collect()}
    assert merged == {("a", T): (2.0, "stored"), ("a", T + m): (9.0, "new"), ("b", T): (7.0, "stored"),
                      ("c", T): (3.0, "new")}


def test_bar_gaps(spark):
    m = dt.timedelta(minutes=1)
    starts = [T, T + m, T + 4 * m, T + 5 * m, T + 10 * m]
    bars = _bars(spark, [("a", s, s + m, 1.0, 1.0, s) for s in starts] + [("b", T, T + m, 1.0, 1.0, T)])
    got = sorted((r.symbol, r.gap_start, r.gap_end, r.missing_bars) for r in bar_gaps(bars).collect())
    assert got == [("a", T + 2 * m, T + 4 * m, 2), ("a", T + 6 * m, T + 10 * m, 4)]


def test_candle_gaps(spark):
    h4 = 14_400_000
    rows = [("a", "4h", 0), ("a", "4h", h4), ("a", "4h", 4 * h4), ("a", "1h", 0), ("a", "1h", 3_600_000 * 5 + 10),
            ("a", "2h", 0), ("a", "2h", 99 * h4)]
    df = spark.createDataFrame(rows, "symbol string, interval string, open_time long")
    got = sorted((r.interval, r.gap_from, r.gap_to, r.missing) for r in candle_gaps(df).collect())
    assert got == [("1h", 0, 18_000_010, 4), ("4h", h4, 4 * h4, 2)]


def test_session_coverage(spark):
    s = dt.timedelta(seconds=1)
    rows = [(1, T), (1, T + 10 * s), (2, T + 12 * s), (2, T + 20 * s), (3, T + 15 * s)]
    df = spark.createDataFrame(rows, "session_id long, received_at timestamp")
    got = {r.session_id: (r.frames, r.gap_after_ms) for r in session_coverage(df).collect()}
    assert got == {1: (2, 2000), 2: (2, -5000), 3: (1, None)}


def test_lateness_matches_a_sequential_scan(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        sym = rng.choice(["a", "b", "c"])
        ts = 1_700_000_000_000 + i * 1000 + rng.randint(-900_000, 30_000)
        msg = T + dt.timedelta(milliseconds=i * 997 + rng.randint(0, 500))
        rows.append((sym, ts, msg, rng.randint(0, 3), i))
    df = spark.createDataFrame(rows, "symbol string, timestamp long, message_time timestamp, partition int, offset long")
    got = {r.symbol: (r.messages, r.late_messages, r.max_behind_ms) for r in lateness(df, 600_000, 7_000).collect()}
    expected = {}
    seen = None
    for sym, ts, msg, part, off in sorted(rows, key=lambda r: (r[2], r[3], r[4])):
        behind = 0 if seen is None else max(seen - ts, 0)
        n, late, worst = expected.get(sym, (0, 0, 0))
        expected[sym] = (n + 1, late + (behind > 600_000), max(worst, behind))
        seen = ts if seen is None else max(seen, ts)
    assert got == expected


def test_session_coverage_across_buckets(spark):
    import random

    rng = random.Random(2)
    rows = []
    for sid in range(60):
        start = T + dt.timedelta(hours=rng.randint(0, 24 * 20), seconds=rng.randint(0, 59))
        for k in range(rng.randint(1, 4)):
            rows.append((sid, start + dt.timedelta(minutes=k * rng.randint(1, 200))))
    df = spark.createDataFrame(rows, "session_id long, received_at timestamp")
    got = {r.session_id: r.gap_after_ms for r in session_coverage(df, bucket_seconds=3 * 86_400).collect()}
    spans = {}
    for sid, t in rows:
        lo, hi = spans.get(sid, (t, t))
        spans[sid] = (min(lo, t), max(hi, t))
    order = sorted(spans, key=lambda k: (spans[k][0], k))
    for here, nxt in zip(order, order[1:] + [None]):
        want = None if nxt is None else int((spans[nxt][0] - spans[here][1]) / dt.timedelta(milliseconds=1))
        assert got[here] == want, here
