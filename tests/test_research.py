"""Barrier labels, quantity bars, correlations, as-of joins and silence alerts on small inputs."""

import datetime as dt
import json
import math
import random

from helpers import T0, envelopes, ms

from tickwise.operators.asof import with_last_candle
from tickwise.operators.barriers import triple_barrier_labels
from tickwise.operators.bars import volume_bars
from tickwise.operators.correlation import symbol_correlations
from tickwise.streaming.jobs import TopicSource, run_silence_alerts

MINUTE = dt.timedelta(minutes=1)


def test_barrier_labels_equal_a_direct_search_across_blocks(spark):
    rng, price, bars = random.Random(5), 100.0, []
    for i in range(2500):
        price *= 1 + rng.gauss(0, 0.0012)
        if rng.random() < 0.8:
            bars.append(("a", T0 + i * MINUTE, price))
    bars += [("b", T0, 5.0), ("b", T0 + MINUTE, 0.0), ("b", T0 + 2 * MINUTE, None), ("b", T0 + 240 * MINUTE, 5.05),
             ("c", T0, 5.0), ("c", T0 + 241 * MINUTE, 9.0)]
    df = spark.createDataFrame(bars, "symbol string, window_start timestamp, price double")
    horizon, newest = dt.timedelta(hours=4), max(at for _, at, p in bars if p)
    expected = {}
    for symbol, at, p in bars:
        if not p:
            continue
        later = [(t, (q - p) / p * 100) for s, t, q in bars if s == symbol and at < t <= at + horizon and q]
        hit = next(((t, c) for t, c in later if abs(c) >= 1 - 1e-9), None)
        label = (1 if hit[1] > 0 else -1) if hit else (0 if at + horizon <= newest else None)
        expected[symbol, at] = (label, hit and hit[0])
    got = {(r.symbol, r.window_start): (r.label, r.hit_start) for r in triple_barrier_labels(df, block_days=1).collect()}
    assert got == expected
    assert got["b", T0][0] == 1 and got["c", T0][0] == 0
    assert triple_barrier_labels(df.limit(0)).count() == 0


def test_volume_bars_equal_a_running_sum(spark):
    rng = random.Random(3)
    trades = [("a", i, round(rng.uniform(1, 9), 2), rng.choice([0.1, 3.7, 40.0, 260.0, 0.0]), i // 3 * 500_000)
              for i in range(300)]
    rows = [(*t, True, 0, t[1]) for t in trades] + [("a", 5, 99.0, 99.0, 0, True, 1, 0), ("a", 900, 1.0, 1e300, 7, True, 0, 900)]
    df = spark.createDataFrame(rows, "symbol string, trade_id long, price double, quantity double, timestamp long, "
                                     "is_buyer_maker boolean, partition int, offset long")
    expected, traded = {}, 0
    for _, _, price, quantity, _ in trades:
        tenths = round(quantity * 10)
        if tenths:
            bar = expected.setdefault(traded // 1000, [])
            traded += tenths
            bar.append((price, traded))
    expected = {b: (t[0][0], t[-1][0], len(t)) for b, t in expected.items() if t[-1][1] >= (b + 1) * 1000}
    got = {r.bar: (r.open, r.close, r.number_of_trades) for r in volume_bars(df).collect()}
    assert got == expected


def test_correlations_do_not_depend_on_the_blocks(spark):
    rng = random.Random(1)
    rows = [(f"s{s}", t, rng.gauss(0, 1) + s * (t % 3)) for s in range(7) for t in range(40) if rng.random() < 0.7]
    rows += [("flat", t, 2.0) for t in range(40)] + [("once", 1, 2.0)]
    df = spark.createDataFrame(rows, "symbol string, open_time long, change double")
    one, many = ({(r.symbol_a, r.symbol_b): (r.shared, r.correlation) for r in symbol_correlations(df, n).collect()}
                 for n in (64, 2))
    assert one.keys() == many.keys() and len(one) == 28
    for pair, (shared, r) in one.items():
        a, b = ({t: c for s, t, c in rows if s == name} for name in pair)
        times = sorted(a.keys() & b.keys())
        assert shared == many[pair][0] == len(times)
        if "flat" in pair:
            assert r is None and many[pair][1] is None
            continue
        ma, mb = sum(a[t] for t in times) / shared, sum(b[t] for t in times) / shared
        direct = sum((a[t] - ma) * (b[t] - mb) for t in times) / math.sqrt(
            sum((a[t] - ma) ** 2 for t in times) * sum((b[t] - mb) ** 2 for t in times))
        assert math.isclose(r, direct, abs_tol=1e-9) and math.isclose(many[pair][1], direct, abs_tol=1e-9)


def test_last_candle_counts_from_the_moment_it_closes(spark):
    candles = spark.createDataFrame([("a", 0, 1.0), ("a", 10, None), ("a", 13, 3.0)], "symbol string, open_time long, price double")
    trades = spark.createDataFrame([("a", t) for t in (5, 9, 10, 19, 20, 22, 23, 900)] + [("b", 50)], "symbol string, timestamp long")
    got = {(r.symbol, r.timestamp): r.candle and r.candle.open_time for r in with_last_candle(trades, candles, 10).collect()}
    assert got == {("a", 5): None, ("a", 9): None, ("a", 10): 0, ("a", 19): 0, ("a", 20): 10, ("a", 22): 10, ("a", 23): 13,
                   ("a", 900): 13, ("b", 50): None}


def test_one_alert_per_silence_also_after_a_restart(spark, tmp_path):
    topic = tmp_path / "trade_envelopes.parquet"

    def send(offset, *trades):
        rows = [(s, json.dumps({"symbol": s, "price": 1.0, "quantity": 1.0, "timestamp": ms(T0 + m * MINUTE), "trade_id": offset + i,
                                "is_buyer_maker": True}), 0, offset + i, T0 + m * MINUTE) for i, (s, m) in enumerate(trades)]
        envelopes(spark, rows).coalesce(1).write.mode("append").parquet(str(topic))
        run_silence_alerts(spark, TopicSource(str(tmp_path)), str(tmp_path / "alerts"), str(tmp_path / "checkpoint"))

    # AAA trades again just before an hour is over, then exactly an hour later
    send(0, ("AAA", 0), ("bbb", 0), ("aaa", 59), ("bbb", 65))
    send(10, ("aaa", 119), ("bbb", 124))
    send(20, ("ccc", 400))
    send(30, ("ccc", 401))
    alerts = spark.read.parquet(str(tmp_path / "alerts")).collect()
    assert sorted((r.symbol, (r.silent_from - T0) // MINUTE, (r.alert_time - T0) // MINUTE) for r in alerts) == [
        ("aaa", 59, 119), ("aaa", 119, 179), ("bbb", 0, 60), ("bbb", 124, 184)]
