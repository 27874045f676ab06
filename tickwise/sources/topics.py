"""Topic messages: decoding trade and candle envelopes, and writing keyed JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.calendar import instant
from tickwise.functions.json import finite, is_json_object, strict_string, utf8, with_parsed_object, with_variant_strings
from tickwise.schemas import CANDLE_FIELDS, CANDLE_SCHEMA, ENVELOPE_SCHEMA, TRADE_FIELDS, TRADE_SCHEMA

_DOUBLE_TRADE_FIELDS = {"price", "quantity"}
_DOUBLE_CANDLE_FIELDS = {f.name for f in CANDLE_SCHEMA.fields if f.dataType.typeName() == "double"}


_STRING_TRADE_FIELDS = {f.name for f in TRADE_SCHEMA.fields if f.dataType.typeName() == "string"}
_STRING_CANDLE_FIELDS = {f.name for f in CANDLE_SCHEMA.fields if f.dataType.typeName() == "string"}


def _decoded_fields(parsed: Column, names, doubles, strings) -> list[Column]:
    out = []
    for name in names:
        field = parsed.getField(name)
        if name in doubles:
            field = finite(field)
        elif name in strings:
            field = strict_string(field)
        out.append(field.alias(name))
    return out


def decode_trades(envelopes: DataFrame) -> DataFrame:
    """One row per trade message, never dropping one.

    Columns: partition, offset, message_time (when the message was written),
    key (UTF-8 text), the six trade fields by exact name, and ``value_text``.
    A value that is not a complete JSON object gives six nulls; a missing,
    null or wrong-typed field (a quoted number, or a number where text belongs) is null.
    """
    value_text = utf8(F.col("value"))
    parsed = with_parsed_object(envelopes, "_trade", value_text, with_variant_strings(TRADE_SCHEMA))
    return parsed.select(
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("message_time"),
        utf8(F.col("key")).alias("key"),
        *_decoded_fields(F.col("_trade"), TRADE_FIELDS, _DOUBLE_TRADE_FIELDS, _STRING_TRADE_FIELDS),
        value_text.alias("value_text"),
    )


def trade_message_columns(decoded: DataFrame) -> DataFrame:
    """The decoded trade record with its topic position."""
    return decoded.select("partition", "offset", "key", *TRADE_FIELDS)


def with_event_time(decoded: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace epoch milliseconds in ``column`` with an exact timestamp (fraction kept).

    A time outside the years 1 to 9999 becomes null.
    """
    return decoded.withColumn(column, instant(F.col(column)))


def decode_candles(envelopes: DataFrame) -> DataFrame:
    """One row per candle message: partition, offset, message_time and the 13 fields.

    Numbers must be JSON numbers and text must be JSON strings; missing, wrong-typed or
    malformed gives null.
    """
    parsed = with_parsed_object(envelopes, "_candle", utf8(F.col("value")), with_variant_strings(CANDLE_SCHEMA))
    return parsed.select(
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("message_time"),
        *_decoded_fields(F.col("_candle"), CANDLE_FIELDS, _DOUBLE_CANDLE_FIELDS, _STRING_CANDLE_FIELDS),
    )


def message_status(decoded: DataFrame) -> DataFrame:
    """Validate each decoded trade message.

    reason = 'unparseable' when the value is not a complete JSON object, else
    'missing_fields' when any trade field is null, else null; status is 'valid'
    or 'quarantined'; raw_value keeps the text of quarantined messages only.
    """
    filled = F.lit(True)
    for name in TRADE_FIELDS:
        filled = filled & F.col(name).isNotNull()
    # only a complete object gives all fields, so the text of a valid trade is not parsed again
    reason = F.when(filled, F.lit(None).cast("string")).when(
        is_json_object(F.col("value_text")), F.lit("missing_fields")).otherwise(F.lit("unparseable"))
    return decoded.withColumn("reason", reason).withColumns(
        {
            "status": F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined")),
            "raw_value": F.when(F.col("reason").isNotNull(), F.col("value_text")),
        }
    )


def raw_messages(envelopes: DataFrame) -> DataFrame:
    """Messages with key and value as UTF-8 text; nothing parsed or dropped."""
    return envelopes.select(
        utf8(F.col("key")).alias("key"),
        utf8(F.col("value")).alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    )


def encode_records(df: DataFrame, key_column: str = "symbol") -> DataFrame:
    """key = ``key_column``; value = JSON of every column, nulls omitted.

    Timestamps are ISO-8601 with milliseconds and offset (``Z`` in UTC).
    """
    return df.select(
        F.col(key_column).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"}).alias("value"),
    )


def write_topic(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append keyed messages to a topic.

    ``fmt='parquet'`` appends to a folder with the same ``key``/``value`` columns a
    Kafka topic holds; ``fmt='kafka'`` writes to the topic named ``target``.
    """
    writer = messages.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", target).save()
    else:
        writer.mode("append").format(fmt).save(target)


def folder_or_file(path: str) -> str:
    """``path`` as a pattern, which streams read alike whether it is a file or a folder of part files."""
    return f"{path[:-1]}[{path[-1]}]"


def read_topic_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """An unbounded stream of topic envelopes, from the start of the topic unless ``options`` say otherwise.

    For ``fmt='kafka'`` ``source`` is the topic to subscribe to; otherwise it is a
    folder of envelope files (``file_glob`` names the file or folder in it that is the topic).
    """
    reader = spark.readStream.option("startingOffsets", "earliest") if fmt == "kafka" else spark.readStream
    reader = reader.options(**(options or {}))
    if fmt == "kafka":
        return reader.format("kafka").option("subscribe", source).load()
    reader = reader.schema(ENVELOPE_SCHEMA).format(fmt)
    if file_glob:
        source = folder_or_file(f"{source.rstrip('/')}/{file_glob}")
    return reader.load(source)
