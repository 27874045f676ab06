"""Record schemas and the column lists shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Trade record carried in the trade topic's value, by exact field name.
TRADE_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("price", DoubleType()),
        StructField("quantity", DoubleType()),
        StructField("timestamp", LongType()),
        StructField("trade_id", LongType()),
        StructField("is_buyer_maker", BooleanType()),
    ]
)
TRADE_FIELDS = [f.name for f in TRADE_SCHEMA.fields]

# Candle record carried in the candle topic's value, by exact field name.
CANDLE_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("open_time", LongType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("close_time", LongType()),
        StructField("quote_asset_volume", DoubleType()),
        StructField("number_of_trades", LongType()),
        StructField("taker_buy_base_asset_volume", DoubleType()),
        StructField("taker_buy_quote_asset_volume", DoubleType()),
        StructField("interval", StringType()),
    ]
)
CANDLE_FIELDS = [f.name for f in CANDLE_SCHEMA.fields]

# The 11 positional fields of an exchange candle array, in array order.
CANDLE_ARRAY_FIELDS = CANDLE_FIELDS[1:12]

# A topic message as a Kafka source returns it.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

BAR_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("price", DoubleType()),
        StructField("volume", DoubleType()),
        StructField("timestamp", TimestampType()),
    ]
)
BAR_COLUMNS = [f.name for f in BAR_SCHEMA.fields]

CALENDAR_COLUMNS = ["hour_of_day", "day_of_week", "day_of_month", "month", "is_weekend"]

# The 33 columns the indicator preset adds, in output order.
FEATURE_COLUMNS = CALENDAR_COLUMNS + [
    "sma_3", "sma_6", "sma_12", "sma_24", "sma_72",
    "ema_3", "ema_6", "ema_12", "ema_24", "ema_72",
    "bb_middle_24", "bb_upper_24", "bb_lower_24",
    "rsi_14",
    "sma_9", "ema_9", "macd_line", "macd_signal", "macd_histogram",
    "volatility_6", "volatility_pct_6",
    "momentum_1", "momentum_3", "momentum_6", "momentum_12",
    "target_price_1", "target_pct_change_1", "target_direction_1",
]
LABEL_COLUMNS = ["target_price_1", "target_pct_change_1", "target_direction_1"]
NON_LABEL_FEATURES = [c for c in FEATURE_COLUMNS if c not in LABEL_COLUMNS]
INT_FEATURES = set(CALENDAR_COLUMNS) | {"target_direction_1"}

# Model inputs of the training table, in order; five are renamed preset columns.
MODEL_FEATURES = [
    "price", "volume",
    "sma_3", "sma_6", "sma_12", "sma_24", "sma_72",
    "ema_3", "ema_6", "ema_12", "ema_24", "ema_72",
    "rsi_14",
    "bb_upper", "bb_lower", "bb_middle",
    "macd", "macd_signal", "macd_hist",
    "volatility_6", "volatility_pct_6",
    "momentum_1", "momentum_3", "momentum_6", "momentum_12",
    "hour_of_day", "day_of_week", "is_weekend",
]
MODEL_ALIASES = {
    "bb_upper": "bb_upper_24",
    "bb_lower": "bb_lower_24",
    "bb_middle": "bb_middle_24",
    "macd": "macd_line",
    "macd_hist": "macd_histogram",
}
MODEL_LABEL = "target_pct_change_1"

# Candle interval tags and their lengths in milliseconds.
INTERVAL_MS = {"1m": 60_000, "1h": 3_600_000, "4h": 14_400_000, "1d": 86_400_000}
