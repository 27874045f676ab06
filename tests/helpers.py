import datetime as dt

from pyspark.sql import functions as F

T0 = dt.datetime(2024, 1, 1)


def series_frame(spark, prices, symbol="aaausdt", step_hours=4, start=T0):
    rows = [(symbol, start + dt.timedelta(hours=step_hours * i), None if p is None else float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "symbol string, timestamp timestamp, price double")


def column(df, name, order="timestamp"):
    return [r[name] for r in df.orderBy(order).select(name).collect()]


def rounded(values, digits=6):
    return [None if v is None else round(v, digits) for v in values]


def envelopes(spark, rows):
    """rows: (key text or None, value text or None, partition, offset, message time)."""
    data = [
        (None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()), "market_trades", p, o, t, 0)
        for k, v, p, o, t in rows
    ]
    return spark.createDataFrame(
        data, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")


def ms(t: dt.datetime) -> int:
    return int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def lit_ts(t):
    return F.lit(t).cast("timestamp")
