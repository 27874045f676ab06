"""Decoding of topic messages, exchange frames and candle pages, dirty input included."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import envelopes
from tickwise.sources.pages import audit_fetches, normalize_candles
from tickwise.sources.topics import decode_candles, decode_trades, message_status, trade_message_columns

T = dt.datetime(2026, 5, 1)
GOOD = '{"symbol": "abcusdt", "price": 1.5, "quantity": 2, "timestamp": 1777593859320, "trade_id": 7, "is_buyer_maker": true}'

# Made-up messages for the test, deliberately malformed or mistyped.
VALUES = [
    ("abcusdt", GOOD),
    ("abcusdt", '{"symbol": "abcusdt", "price": "1.5", "quantity": 2, "timestamp": 1, "trade_id": 2.5, "is_buyer_maker": "true"}'),
    ("abcusdt", '{"symbol": "abcusdt", "price": 1.5, "q'),
    (None, "[]"),
    ("x", "null"),
    ("x", "{}"),
    ("x", "ping"),
    ("x", ""),
    ("x", '{"symbol": "ABCUSDT", "price": "NaN", "extra": {"deep": [1, 2, 3]}, "timestamp": 5}'),
    ("abcusdt", '{"symbol": "abcusdt", "price": 3, "quantity": 1e-8, "timestamp": 9, "trade_id": 1, "is_buyer_maker": false}'),
]


def _decoded(spark):
    env = envelopes(spark, [(k, v, 0, i, T) for i, (k, v) in enumerate(VALUES)])
    return trade_message_columns(decode_trades(env)).orderBy("offset").collect()


def test_decode_trades(spark):
    rows = _decoded(spark)
    assert len(rows) == len(VALUES)
    r0 = rows[0]
    assert (r0.key, r0.symbol, r0.price, r0.quantity, r0.timestamp, r0.trade_id, r0.is_buyer_maker) == (
        "abcusdt", "abcusdt", 1.5, 2.0, 1777593859320, 7, True)
    r1 = rows[1]
    assert (r1.symbol, r1.price, r1.quantity, r1.timestamp, r1.trade_id, r1.is_buyer_maker) == (
        "abcusdt", None, 2.0, 1, None, None)
    for i in (2, 3, 4, 5, 6, 7):
        r = rows[i]
        assert (r.symbol, r.price, r.quantity, r.timestamp, r.trade_id, r.is_buyer_maker) == (None,) * 6, i
    assert rows[3].key is None
    assert rows[8].symbol == "ABCUSDT" and rows[8].price is None and rows[8].timestamp == 5
    assert rows[9].price == 3.0 and rows[9].quantity == 1e-8


def test_message_status(spark):
    env = envelopes(spark, [(k, v, 0, i, T) for i, (k, v) in enumerate(VALUES)])
    rows = message_status(decode_trades(env)).orderBy("offset").collect()
    reasons = [r.reason for r in rows]
    assert reasons == [None, "missing_fields", "unparseable", "unparseable", "unparseable", "missing_fields",
                       "unparseable", "unparseable", "missing_fields", None]
    assert rows[0].status == "valid" and rows[0].raw_value is None
    assert rows[2].status == "quarantined" and rows[2].raw_value == VALUES[2][1]


# Made-up exchange frames for the test: trade events, other kinds and broken text.
FRAMES = [
    '{"e":"trade","E":1,"s":"ABCUSDT","t":11,"p":"1.23","q":"0.5","T":99,"m":true,"M":true}',
    '{"e":"trade","s":"abcusdt","t":12,"p":2,"q":3,"T":100,"m":false}',
    '{"e":"Trade","s":"ABCUSDT","t":13,"p":"1","q":"1","T":101,"m":true}',
    '{"e":"aggTrade","s":"ABCUSDT","a":14,"p":"1","q":"1","T":102,"m":true}',
    '{"result":null,"id":5}',
    '{"code":-1003,"msg":"Too many requests"}',
    '{"e":"trade","s":"ABCUSDT","t":15,"p":"","q":"1","T":103,"m":true}',
    '{"e":"trade","s":"ABCUSDT","t":16,"p":"abc","q":"1","T":104,"m":true}',
    '{"e":"trade","s":"ABCUSDT","t":17,"p":"1","T":105,"m":true}',
    '{"e":"trade","s":"ABCUSDT","t":18,"p":"1","q":"1","T":106',
    '{"e":"trade","s":"ABCUSDT","t":19,"p":null,"q":"1","T":107,"m":true}',
    '{"e":5,"x":1}',
    '{"x":1}',
    'not json',
]


def _frames(spark):
    return spark.createDataFrame([(i, 1, p) for i, p in enumerate(FRAMES)], "frame_id long, session_id long, payload string")


def test_normalize_candles_and_audit(spark):
    pages = [
        (1, "ABCUSDT", "4h", 0, 500, dt.datetime(2026, 5, 1, 0, 0, 1),
         '[[1704067200000,"100","104","99","102","6.5",1704081599999,"661",4,"3","298","0"],[1704081600000,"1"]]'),
        (2, "ABCUSDT", "4h", 0, 500, dt.datetime(2026, 5, 1, 0, 0, 2), "[]"),
        (3, "NOPEUSDT", "4h", 0, 500, dt.datetime(2026, 5, 1, 0, 0, 3), '{"code":-1121,"msg":"Invalid symbol."}'),
    ]
    df = spark.createDataFrame(pages, "page_id long, symbol string, interval string, start_time long, end_time long, "
                                      "fetched_at timestamp, payload string")
    rows = normalize_candles(df).orderBy("page_id", "position").collect()
    assert len(rows) == 2
    c = rows[0]
    assert (c.symbol, c.open_time, c.open, c.high, c.low, c.close, c.volume, c.close_time, c.quote_asset_volume,
            c.number_of_trades, c.taker_buy_base_asset_volume, c.taker_buy_quote_asset_volume, c.interval) == (
        "abcusdt", 1704067200000, 100.0, 104.0, 99.0, 102.0, 6.5, 1704081599999, 661.0, 4, 3.0, 298.0, "4h")
    assert rows[1].position == 1 and rows[1].open == 1.0 and rows[1].high is None
    audit = {r.symbol: r for r in audit_fetches(df).collect()}
    a = audit["ABCUSDT"]
    assert (a.pages, a.error_pages, a.candles, a.first_open, a.last_open, a.ended_empty) == (
        2, 0, 2, 1704067200000, 1704081600000, True)
    n = audit["NOPEUSDT"]
    assert (n.pages, n.error_pages, n.candles, n.first_open, n.ended_empty) == (1, 1, 0, None, False)


def test_decode_candles(spark):
    # made-up candle messages; the second is truncated on purpose
    vals = [
        '{"symbol": "abc", "open_time": 1, "open": 1.0, "high": 2, "low": 0.5, "close": 1.5, "volume": 3.0, '
        '"close_time": 2, "quote_asset_volume": 4.0, "number_of_trades": 5, "taker_buy_base_asset_volume": 1.0, '
        '"taker_buy_quote_asset_volume": 1.5, "interval": "4h"}',
        '{"symbol": "abc", "open_time": 1, "open": "1.0"',
    ]
    env = envelopes(spark, [("abc", v, 0, i, T) for i, v in enumerate(vals)])
    rows = decode_candles(env).orderBy("offset").collect()
    assert rows[0].high == 2.0 and rows[0].number_of_trades == 5 and rows[0].interval == "4h"
    assert rows[1].symbol is None and rows[1].open_time is None


def test_encoded_records_read_back(spark):
    import datetime as dt
    from tickwise.sources.topics import encode_records

    t = dt.datetime(2026, 5, 1, 0, 1)
    bars = spark.createDataFrame([("abc", t, t + dt.timedelta(minutes=1), 0.1 + 0.2, None, t)],
                                 "symbol string, window_start timestamp, window_end timestamp, price double, "
                                 "volume double, timestamp timestamp")
    msg = encode_records(bars).first()
    assert msg.key == "abc"
    assert '"window_start":"2026-05-01T00:01:00.000Z"' in msg.value and "volume" not in msg.value
    back = spark.createDataFrame([(msg.value,)], "v string").select(
        F.from_json("v", "symbol string, price double, window_end timestamp").alias("r")).first().r
    assert back.price == 0.1 + 0.2 and back.symbol == "abc" and back.window_end == t + dt.timedelta(minutes=1)


def _reference_decode(text):
    """Independent decoder: json.loads plus explicit JSON type checks."""
    import json
    import math

    nulls = (None,) * 6
    if text is None:
        return nulls
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return nulls
    if not isinstance(obj, dict):
        return nulls

    def number(v):
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return None
        f = float(v)
        return f if math.isfinite(f) else None

    def integer(v):
        if isinstance(v, bool) or not isinstance(v, int) or not -(2 ** 63) <= v < 2 ** 63:
            return None
        return v

    sym = obj.get("symbol")
    return (sym if isinstance(sym, str) else None, number(obj.get("price")), number(obj.get("quantity")),
            integer(obj.get("timestamp")), integer(obj.get("trade_id")),
            obj.get("is_buyer_maker") if isinstance(obj.get("is_buyer_maker"), bool) else None)


def test_decode_matches_an_independent_decoder_on_random_messages(spark):
    import json
    import random

    rng = random.Random(17)
    pools = {
        "symbol": [lambda: "abcusdt", lambda: "ZorUSDT", lambda: 5, lambda: None, lambda: ["x"]],
        "price": [lambda: rng.uniform(0, 1e5), lambda: rng.randint(0, 10 ** 6), lambda: str(rng.random()),
                  lambda: None, lambda: True, lambda: 1e-300],
        "quantity": [lambda: rng.uniform(1e-8, 1e4), lambda: 3, lambda: "0.5", lambda: {"v": 1}],
        "timestamp": [lambda: rng.randint(1, 2 ** 62), lambda: 2 ** 64, lambda: 1.5, lambda: "17", lambda: None],
        "trade_id": [lambda: rng.randint(0, 10 ** 12), lambda: -4, lambda: 2.0, lambda: False],
        "is_buyer_maker": [lambda: True, lambda: False, lambda: "true", lambda: 1, lambda: None],
    }
    values = []
    for _ in range(3000):
        obj = {k: rng.choice(v)() for k, v in pools.items() if rng.random() < 0.85}
        if rng.random() < 0.2:
            obj["extra"] = {"deep": [1, {"x": "y" * rng.randint(0, 50)}]}
        text = json.dumps(obj)
        roll = rng.random()
        if roll < 0.1:
            text = text[: rng.randint(0, len(text) - 1)]
        elif roll < 0.13:
            text = rng.choice(["[]", "null", "ping", "", "[1, 2]", '"s"', "{}"])
        values.append(text)
    # made-up topic messages for the test, some deliberately broken
    env = envelopes(spark, [("k", v, 0, i, T) for i, v in enumerate(values)])
    got = {r.offset: (r.symbol, r.price, r.quantity, r.timestamp, r.trade_id, r.is_buyer_maker)
           for r in trade_message_columns(decode_trades(env)).collect()}
    for i, text in enumerate(values):
        assert got[i] == _reference_decode(text), (i, text)
