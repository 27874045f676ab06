"""DuckDB statements of what the trade-topic jobs return, used to test them.

Each constant is one SELECT over the tables registered as views under their own
names. JSON is decoded with the same rules as the jobs: a value counts only when
it is a complete JSON object, and a field of the wrong JSON type is null.
"""

# decoded trade messages: position, message time, key and the six typed fields
DECODED_TRADES_CTE = """
msg AS (
  SELECT "partition", "offset", "timestamp" AS message_time, decode("key") AS "key", decode("value") AS v
  FROM trade_envelopes
),
obj AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM msg
),
decoded AS (
  SELECT "partition", "offset", message_time, "key", v AS value_text,
    CASE WHEN json_type(o, '$.symbol') = 'VARCHAR' THEN o ->> '$.symbol' END AS symbol,
    CASE WHEN json_type(o, '$.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (o ->> '$.price')::DOUBLE END AS price,
    CASE WHEN json_type(o, '$.quantity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (o ->> '$.quantity')::DOUBLE END AS quantity,
    CASE WHEN json_type(o, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN (o ->> '$.timestamp')::BIGINT END AS ts_ms,
    CASE WHEN json_type(o, '$.trade_id') IN ('BIGINT', 'UBIGINT') THEN (o ->> '$.trade_id')::BIGINT END AS trade_id,
    CASE WHEN json_type(o, '$.is_buyer_maker') = 'BOOLEAN' THEN (o ->> '$.is_buyer_maker')::BOOLEAN END AS is_buyer_maker,
    o IS NOT NULL AS is_object
  FROM obj
)"""


def bars_cte(bar_ms: int, slide_ms: int | None = None, name: str = "bars") -> str:
    """Per-symbol bars of ``decoded`` with windows of ``bar_ms`` starting every ``slide_ms``."""
    slide_ms = slide_ms or bar_ms
    copies = bar_ms // slide_ms
    return f"""
{name}_in AS (
  SELECT symbol, price, quantity, ts_ms - (((ts_ms % {slide_ms}) + {slide_ms}) % {slide_ms}) AS last_start
  FROM decoded WHERE symbol IS NOT NULL AND ts_ms IS NOT NULL
),
{name}_w AS (
  SELECT symbol, price, quantity, last_start - k * {slide_ms} AS start_ms
  FROM {name}_in, range(0, {copies}) AS r(k)
),
{name} AS (
  SELECT symbol, make_timestamp(start_ms * 1000) AS window_start,
    make_timestamp((start_ms + {bar_ms}) * 1000) AS window_end,
    avg(price) AS price, sum(quantity) AS volume, make_timestamp(start_ms * 1000) AS "timestamp"
  FROM {name}_w GROUP BY symbol, start_ms
)"""


def trade_candles_cte(interval_ms: int = 14_400_000, label: str = "4h", symbol: str = "symbol",
                      name: str = "candles") -> str:
    """Candles built from ``decoded``: one copy per trade id, first/last by (time, trade id)."""
    return f"""
{name}_in AS (
  SELECT {symbol} AS symbol, trade_id, price, quantity, ts_ms, is_buyer_maker,
    row_number() OVER (PARTITION BY {symbol}, trade_id ORDER BY "partition", "offset") AS copy_no
  FROM decoded
  WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL AND ts_ms IS NOT NULL AND trade_id IS NOT NULL
),
{name} AS (
  SELECT symbol, ts_ms - (((ts_ms % {interval_ms}) + {interval_ms}) % {interval_ms}) AS open_time,
    first(price ORDER BY ts_ms, trade_id) AS "open", max(price) AS high, min(price) AS low,
    last(price ORDER BY ts_ms, trade_id) AS "close", sum(quantity) AS volume,
    ts_ms - (((ts_ms % {interval_ms}) + {interval_ms}) % {interval_ms}) + {interval_ms - 1} AS close_time,
    sum(price * quantity) AS quote_asset_volume, count(*) AS number_of_trades,
    coalesce(sum(CASE WHEN is_buyer_maker = false THEN quantity END), 0) AS taker_buy_base_asset_volume,
    coalesce(sum(CASE WHEN is_buyer_maker = false THEN price * quantity END), 0) AS taker_buy_quote_asset_volume,
    '{label}' AS "interval"
  FROM {name}_in WHERE copy_no = 1
  GROUP BY symbol, ts_ms - (((ts_ms % {interval_ms}) + {interval_ms}) % {interval_ms})
)"""


DECODED_TRADES_SQL = f"""WITH {DECODED_TRADES_CTE}
SELECT "partition", "offset", "key", symbol, price, quantity, ts_ms AS "timestamp", trade_id, is_buyer_maker
FROM decoded"""

EVENT_TIME_SQL = f"""WITH {DECODED_TRADES_CTE}
SELECT "partition", "offset", symbol, price, quantity, make_timestamp(ts_ms * 1000) AS "timestamp", trade_id, is_buyer_maker
FROM decoded"""

TRADE_CALENDAR_SQL = f"""WITH {DECODED_TRADES_CTE},
t AS (SELECT "partition", "offset", make_timestamp(ts_ms * 1000) AS ts FROM decoded)
SELECT "partition", "offset", ts AS "timestamp",
  hour(ts)::INTEGER AS hour_of_day, (dayofweek(ts) + 1)::INTEGER AS day_of_week,
  dayofmonth(ts)::INTEGER AS day_of_month, month(ts)::INTEGER AS "month",
  CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END::INTEGER AS is_weekend
FROM t"""

ONE_MINUTE_BARS_SQL = f"""WITH {DECODED_TRADES_CTE}, {bars_cte(60_000)}
SELECT * FROM bars"""

FOUR_HOUR_BARS_SQL = f"""WITH {DECODED_TRADES_CTE}, {bars_cte(14_400_000)}
SELECT * FROM bars"""

SLIDING_FOUR_HOUR_BARS_SQL = f"""WITH {DECODED_TRADES_CTE}, {bars_cte(14_400_000, 3_600_000)}
SELECT * FROM bars"""

TRADE_CANDLES_SQL = f"""WITH {DECODED_TRADES_CTE}, {trade_candles_cte()}
SELECT * FROM candles"""

MINUTE_BAR_GAPS_SQL = f"""WITH {DECODED_TRADES_CTE}, {bars_cte(60_000)},
g AS (
  SELECT symbol, window_start, lag(window_start) OVER w AS prev_start, lag(window_end) OVER w AS gap_start
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY window_start)
)
SELECT symbol, gap_start, window_start AS gap_end,
  ((epoch_us(window_start) - epoch_us(gap_start)) // 60000000)::BIGINT AS missing_bars
FROM g WHERE epoch_us(window_start) - epoch_us(prev_start) > 60000000"""

KEY_VALUE_MISMATCH_SQL = f"""WITH {DECODED_TRADES_CTE}
SELECT "partition", "offset", "key", symbol FROM decoded WHERE "key" IS DISTINCT FROM symbol"""

EARLIEST_TRADE_COPIES_SQL = f"""WITH {DECODED_TRADES_CTE},
c AS (
  SELECT lower(symbol) AS symbol, trade_id, price, quantity, ts_ms, is_buyer_maker, "partition", "offset",
    row_number() OVER (PARTITION BY lower(symbol), trade_id ORDER BY message_time, "partition", "offset") AS rn
  FROM decoded WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
)
SELECT symbol, trade_id, price, quantity, ts_ms AS "timestamp", is_buyer_maker, "partition", "offset"
FROM c WHERE rn = 1"""

SYMBOL_ACTIVITY_SQL = f"""WITH {DECODED_TRADES_CTE}
SELECT symbol, count(*) AS messages, count(DISTINCT trade_id) AS trades,
  make_timestamp(min(ts_ms) * 1000) AS first_trade, make_timestamp(max(ts_ms) * 1000) AS last_trade,
  sum(quantity) AS volume
FROM decoded WHERE symbol IS NOT NULL GROUP BY symbol"""

MESSAGE_STATUS_SQL = f"""WITH {DECODED_TRADES_CTE},
r AS (
  SELECT "partition", "offset", value_text,
    CASE WHEN NOT is_object THEN 'unparseable'
         WHEN symbol IS NULL OR price IS NULL OR quantity IS NULL OR ts_ms IS NULL OR trade_id IS NULL
              OR is_buyer_maker IS NULL THEN 'missing_fields' END AS reason
  FROM decoded
)
SELECT "partition", "offset", CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason,
  CASE WHEN reason IS NOT NULL THEN value_text END AS raw_value
FROM r"""

LATE_TRADES_SQL = f"""WITH {DECODED_TRADES_CTE},
o AS (
  SELECT symbol, ts_ms,
    max(ts_ms) OVER (ORDER BY message_time, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM decoded WHERE symbol IS NOT NULL AND ts_ms IS NOT NULL
),
b AS (SELECT symbol, greatest(coalesce(seen - ts_ms, 0), 0) AS behind FROM o)
SELECT symbol, count(*) AS messages, count(*) FILTER (WHERE behind > 600000) AS late_messages,
  max(behind)::BIGINT AS max_behind_ms
FROM b GROUP BY symbol"""

# closed bars of the watermarked stream: bars ending at least the delay before the latest trade
CLOSED_MINUTE_BARS_SQL = f"""WITH {DECODED_TRADES_CTE}, {bars_cte(60_000)}
SELECT * FROM bars
WHERE epoch_us(window_end) <= (SELECT max(ts_ms) FROM decoded) * 1000 - 600000000"""

CLOSED_TRADE_CANDLES_SQL = f"""WITH {DECODED_TRADES_CTE}, {trade_candles_cte()}
SELECT * FROM candles
WHERE close_time + 1 <= (SELECT max(ts_ms) FROM decoded) - 600000"""

RAW_TRADE_MESSAGES_SQL = """SELECT decode("key") AS "key", decode("value") AS "value", topic, "partition", "offset",
  timezone('UTC', "timestamp") AS "timestamp"
FROM trade_envelopes"""

TRACKED_TRADE_MESSAGES_SQL = f"""WITH {DECODED_TRADES_CTE}
SELECT "partition", "offset", symbol, price, quantity, ts_ms AS "timestamp", trade_id, is_buyer_maker
FROM decoded WHERE lower(trim(symbol)) IN (SELECT lower(trim(symbol)) FROM watchlist)"""

# re-sent trade copies dropped; the columns a deduplicated trade stream carries
STREAM_DEDUPLICATED_TRADES_SQL = f"""SELECT symbol, trade_id, price, quantity, "timestamp", is_buyer_maker
FROM ({EARLIEST_TRADE_COPIES_SQL}) t"""
