"""DuckDB statements of what the candle-topic jobs return, used to test them."""

from __future__ import annotations

from tickwise.plans.features_sql import FEATURES, LABELS, MODEL, preset_ctes
from tickwise.plans.trades_sql import DECODED_TRADES_CTE, trade_candles_cte

_NUM = "('DOUBLE', 'BIGINT', 'UBIGINT')"
_INT = "('BIGINT', 'UBIGINT')"

# candle messages decoded by exact field name; numbers must be JSON numbers
DECODED_CANDLES_CTE = f"""
cmsg AS (
  SELECT "partition", "offset", "timestamp" AS message_time, decode("value") AS v FROM candle_envelopes
),
cobj AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM cmsg),
cdecoded AS (
  SELECT "partition", "offset", message_time,
    CASE WHEN json_type(o, '$.symbol') = 'VARCHAR' THEN o ->> '$.symbol' END AS symbol,
    CASE WHEN json_type(o, '$.open_time') IN {_INT} THEN (o ->> '$.open_time')::BIGINT END AS open_time,
    CASE WHEN json_type(o, '$.open') IN {_NUM} THEN (o ->> '$.open')::DOUBLE END AS "open",
    CASE WHEN json_type(o, '$.high') IN {_NUM} THEN (o ->> '$.high')::DOUBLE END AS high,
    CASE WHEN json_type(o, '$.low') IN {_NUM} THEN (o ->> '$.low')::DOUBLE END AS low,
    CASE WHEN json_type(o, '$.close') IN {_NUM} THEN (o ->> '$.close')::DOUBLE END AS "close",
    CASE WHEN json_type(o, '$.volume') IN {_NUM} THEN (o ->> '$.volume')::DOUBLE END AS volume,
    CASE WHEN json_type(o, '$.close_time') IN {_INT} THEN (o ->> '$.close_time')::BIGINT END AS close_time,
    CASE WHEN json_type(o, '$.quote_asset_volume') IN {_NUM} THEN (o ->> '$.quote_asset_volume')::DOUBLE END AS quote_asset_volume,
    CASE WHEN json_type(o, '$.number_of_trades') IN {_INT} THEN (o ->> '$.number_of_trades')::BIGINT END AS number_of_trades,
    CASE WHEN json_type(o, '$.taker_buy_base_asset_volume') IN {_NUM} THEN (o ->> '$.taker_buy_base_asset_volume')::DOUBLE END AS taker_buy_base_asset_volume,
    CASE WHEN json_type(o, '$.taker_buy_quote_asset_volume') IN {_NUM} THEN (o ->> '$.taker_buy_quote_asset_volume')::DOUBLE END AS taker_buy_quote_asset_volume,
    CASE WHEN json_type(o, '$.interval') = 'VARCHAR' THEN o ->> '$.interval' END AS "interval"
  FROM cobj
)"""

CANDLE_COLS = (
    'symbol, open_time, "open", high, low, "close", volume, close_time, quote_asset_volume, number_of_trades, '
    'taker_buy_base_asset_volume, taker_buy_quote_asset_volume, "interval"'
)


def kept_candles_cte(symbol: str = "symbol", where: str = "") -> str:
    """``kept``: one candle per (symbol, interval, open_time), the most complete copy."""
    return f"""
ranked AS (
  SELECT * REPLACE ({symbol} AS symbol),
    row_number() OVER (PARTITION BY {symbol}, "interval", open_time
      ORDER BY number_of_trades IS NOT NULL DESC, coalesce(number_of_trades, 0) DESC, message_time DESC,
               "partition" DESC, "offset" DESC) AS rn
  FROM cdecoded WHERE symbol IS NOT NULL AND "interval" IS NOT NULL AND open_time IS NOT NULL {where}
),
kept AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)"""


DEDUP_CANDLES_SQL = f"""WITH {DECODED_CANDLES_CTE}, {kept_candles_cte()}
SELECT {CANDLE_COLS}, "partition", "offset" FROM kept"""

CANDLE_GAPS_SQL = f"""WITH {DECODED_CANDLES_CTE}, {kept_candles_cte()},
l AS (
  SELECT symbol, "interval", open_time,
    CASE "interval" WHEN '1h' THEN 3600000 WHEN '4h' THEN 14400000 WHEN '1d' THEN 86400000 END AS len,
    lag(open_time) OVER (PARTITION BY symbol, "interval" ORDER BY open_time) AS gap_from
  FROM kept WHERE "interval" IN ('1h', '4h', '1d')
)
SELECT symbol, "interval", gap_from, open_time AS gap_to, ((open_time - gap_from) // len - 1)::BIGINT AS missing
FROM l WHERE open_time - gap_from > len"""

_AS_OF = "(SELECT max(epoch_ms(message_time)) FROM cdecoded)"

HISTORY_LOOKBACK_SQL = f"""WITH {DECODED_CANDLES_CTE}
SELECT "partition", "offset", {CANDLE_COLS} FROM cdecoded
WHERE open_time IS NOT NULL AND open_time BETWEEN {_AS_OF} - 3 * 2592000000::BIGINT AND {_AS_OF}"""

HISTORY_FOR_WATCHLIST_SQL = f"""WITH {DECODED_CANDLES_CTE}, {kept_candles_cte()},
wants AS (
  SELECT DISTINCT lower(trim(symbol)) AS w_symbol, kline_interval AS w_interval,
    coalesce(lookback_months, 3) AS w_months FROM watchlist
)
SELECT {CANDLE_COLS} FROM kept k
WHERE EXISTS (
  SELECT 1 FROM wants w WHERE w.w_symbol = k.symbol AND w.w_interval = k."interval"
    AND k.open_time BETWEEN {_AS_OF} - w.w_months::BIGINT * 2592000000::BIGINT AND {_AS_OF}
)"""

_CANDLE_SERIES = f"""{DECODED_CANDLES_CTE}, {kept_candles_cte()},
series AS (
  SELECT symbol, "interval", open_time, make_timestamp(open_time * 1000) AS "timestamp", "close" AS price,
    volume, number_of_trades FROM kept
),
{preset_ctes(["symbol", "interval"])}"""

CANDLE_FEATURES_SQL = f"""WITH RECURSIVE {_CANDLE_SERIES}
SELECT symbol, "interval", open_time, "timestamp", price, volume, number_of_trades, {FEATURES}, {LABELS} FROM f_all"""

CANDLE_TRAINING_SQL = f"""SELECT * FROM (WITH RECURSIVE {_CANDLE_SERIES}
SELECT {MODEL} FROM f_all) t WHERE COLUMNS(*) IS NOT NULL"""

_FOUR_HOUR_ONLY = "AND \"interval\" = '4h'"
CANDLE_RECONCILIATION_SQL = f"""WITH {DECODED_TRADES_CTE}, {trade_candles_cte(symbol="lower(symbol)")},
{DECODED_CANDLES_CTE}, {kept_candles_cte("lower(symbol)", _FOUR_HOUR_ONLY)},
j AS (
  SELECT coalesce(c.symbol, k.symbol) AS symbol, coalesce(c.open_time, k.open_time) AS open_time,
    CASE WHEN c.symbol IS NOT NULL AND k.symbol IS NOT NULL THEN 'both'
         WHEN c.symbol IS NOT NULL THEN 'trades_only' ELSE 'topic_only' END AS status,
    c."close" AS trade_close, k."close" AS topic_close, c.volume AS trade_volume, k.volume AS topic_volume,
    c.number_of_trades AS trade_count, k.number_of_trades AS topic_count
  FROM candles c FULL OUTER JOIN kept k ON c.symbol = k.symbol AND c.open_time = k.open_time
)
SELECT *, (trade_close - topic_close) / nullif(topic_close, 0) * 100 AS close_diff_pct FROM j"""

CONTINUOUS_CANDLE_FEATURES_SQL = f"""WITH RECURSIVE {DECODED_TRADES_CTE}, {trade_candles_cte(symbol="lower(symbol)")},
{DECODED_CANDLES_CTE}, {kept_candles_cte("lower(symbol)", _FOUR_HOUR_ONLY)},
sides AS (
  SELECT symbol, open_time, "close" AS price, volume, number_of_trades, 'trades' AS source FROM candles
  UNION ALL SELECT symbol, open_time, "close", volume, number_of_trades, 'topic' FROM kept
),
series AS (
  SELECT symbol, open_time, make_timestamp(open_time * 1000) AS "timestamp", price, volume, number_of_trades, source
  FROM sides
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time
    ORDER BY number_of_trades DESC NULLS LAST, source = 'topic' DESC) = 1
),
{preset_ctes(["symbol"])}
SELECT symbol, open_time, "timestamp", price, volume, number_of_trades, source, {FEATURES}, {LABELS} FROM f_all"""
