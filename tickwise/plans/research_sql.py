"""DuckDB statements of what the research jobs return, used to test them."""

from __future__ import annotations

from tickwise.plans.candles_sql import CONTINUOUS_CANDLE_FEATURES_SQL, DECODED_CANDLES_CTE, kept_candles_cte
from tickwise.plans.trades_sql import DECODED_TRADES_CTE, bars_cte, trade_candles_cte

TRIPLE_BARRIER_SQL = f"""WITH {DECODED_TRADES_CTE}, {bars_cte(60_000)},
b AS (SELECT symbol, window_start, price FROM bars WHERE price > 0),
later AS (
  SELECT a.symbol, a.window_start, l.window_start AS hit_start, (l.price - a.price) / a.price * 100 AS change
  FROM b a JOIN b l ON a.symbol = l.symbol AND l.window_start > a.window_start
    AND l.window_start <= a.window_start + INTERVAL 4 HOUR
),
hits AS (
  SELECT symbol, window_start, min(hit_start) AS hit_start, arg_min(change, hit_start) AS hit_pct_change
  FROM later WHERE abs(change) >= 1 - 1e-9 GROUP BY symbol, window_start
)
SELECT b.symbol, b.window_start, b.price,
  CASE WHEN hit_pct_change > 0 THEN 1 WHEN hit_pct_change < 0 THEN -1
       WHEN b.window_start + INTERVAL 4 HOUR <= (SELECT max(window_start) FROM b) THEN 0 END AS label,
  hit_start, hit_pct_change
FROM b LEFT JOIN hits h ON b.symbol = h.symbol AND b.window_start = h.window_start"""

TRADES_WITH_LAST_CANDLE_SQL = f"""WITH {DECODED_TRADES_CTE},
known AS (SELECT symbol, open_time, price, rsi_14, open_time + 14400000 AS closed FROM ({CONTINUOUS_CANDLE_FEATURES_SQL}) f),
t AS (
  SELECT "partition", "offset", lower(symbol) AS symbol, ts_ms, price FROM decoded
  WHERE symbol IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT t."partition", t."offset", t.symbol, t.ts_ms AS "timestamp", t.price, k.open_time AS candle_open_time,
  k.price AS candle_close, k.rsi_14 AS candle_rsi_14, (t.price - k.price) / nullif(k.price, 0) * 100 AS pct_from_close
FROM t ASOF LEFT JOIN known k ON t.symbol = k.symbol AND t.ts_ms >= k.closed"""

# quantities in whole units of 1e-8
VOLUME_BARS_SQL = f"""WITH {DECODED_TRADES_CTE}, {trade_candles_cte()},
q AS (
  SELECT symbol, ts_ms, trade_id, price, round(quantity * 1e8)::HUGEINT AS units FROM candles_in
  WHERE copy_no = 1 AND quantity <= 1e12 AND round(quantity * 1e8) > 0
),
s AS (SELECT *, sum(units) OVER (PARTITION BY symbol ORDER BY ts_ms, trade_id) AS traded FROM q),
n AS (SELECT *, ((traded - units) // 10000000000)::BIGINT AS bar FROM s)
SELECT symbol, bar, min(ts_ms) AS start_time, max(ts_ms) AS end_time, first(price ORDER BY ts_ms, trade_id) AS "open",
  max(price) AS high, min(price) AS low, last(price ORDER BY ts_ms, trade_id) AS "close",
  sum(units)::DOUBLE / 1e8 AS volume, count(*) AS number_of_trades
FROM n GROUP BY symbol, bar HAVING max(traded) >= (bar + 1) * 10000000000::HUGEINT"""

_FOUR_HOUR_ONLY = "AND \"interval\" = '4h'"
SYMBOL_CORRELATIONS_SQL = f"""WITH {DECODED_CANDLES_CTE}, {kept_candles_cte("lower(symbol)", _FOUR_HOUR_ONLY)},
c AS (
  SELECT b.symbol, b.open_time, (b."close" - a."close") / a."close" * 100 AS change
  FROM kept a JOIN kept b ON a.symbol = b.symbol AND b.open_time = a.open_time + 14400000
  WHERE a."close" > 0 AND b."close" > 0
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared,
  CASE WHEN least(max(a.change) - min(a.change), max(b.change) - min(b.change)) >= 1e-9
       THEN corr(a.change, b.change) END AS correlation
FROM c a JOIN c b ON a.open_time = b.open_time AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 2"""

LATE_BAR_CORRECTIONS_SQL = f"""WITH {DECODED_TRADES_CTE},
o AS (
  SELECT symbol, price, quantity, ts_ms - ts_ms % 60000 AS start_ms,
    max(ts_ms) OVER (ORDER BY message_time, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM decoded WHERE symbol IS NOT NULL AND ts_ms IS NOT NULL
),
m AS (SELECT *, coalesce(start_ms + 60000 <= seen - 600000, false) AS missed FROM o)
SELECT symbol, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
  avg(price) AS price, sum(quantity) AS volume, avg(price) FILTER (WHERE NOT missed) AS live_price,
  sum(quantity) FILTER (WHERE NOT missed) AS live_volume, count(*) FILTER (WHERE NOT missed) AS live_messages,
  count(*) FILTER (WHERE missed) AS missed_messages
FROM m GROUP BY symbol, start_ms HAVING count(*) FILTER (WHERE missed) > 0"""

SILENT_SYMBOLS_SQL = f"""WITH {DECODED_TRADES_CTE},
t AS (SELECT DISTINCT lower(symbol) AS symbol, ts_ms FROM decoded WHERE symbol IS NOT NULL AND ts_ms IS NOT NULL),
n AS (SELECT *, lead(ts_ms) OVER (PARTITION BY symbol ORDER BY ts_ms) AS following FROM t)
SELECT symbol, make_timestamp(ts_ms * 1000) AS silent_from, make_timestamp((ts_ms + 3600000) * 1000) AS alert_time
FROM n WHERE coalesce(following >= ts_ms + 3600000, true)
  AND ts_ms + 3600000 <= (SELECT max(ts_ms) FROM decoded) - 600000"""
