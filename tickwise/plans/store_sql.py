"""DuckDB statements of what the bar-store jobs return, used to test them."""

from tickwise.plans.trades_sql import DECODED_TRADES_CTE, bars_cte

LATEST_STORED_BARS_CTE = """
stored AS (
  SELECT symbol, timezone('UTC', window_start) AS window_start, timezone('UTC', window_end) AS window_end, price,
    volume, timezone('UTC', "timestamp") AS "timestamp", batch_id, timezone('UTC', written_at) AS written_at,
    row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC, written_at DESC) AS rn
  FROM bar_store
),
latest AS (SELECT * EXCLUDE (rn) FROM stored WHERE rn = 1)"""

LATEST_STORED_BARS_SQL = f"""WITH {LATEST_STORED_BARS_CTE}
SELECT * FROM latest"""

UPSERTED_BARS_SQL = f"""WITH {DECODED_TRADES_CTE}, {bars_cte(60_000)}, {LATEST_STORED_BARS_CTE}
SELECT symbol, window_start, window_end, price, volume, "timestamp", 'new' AS source FROM bars
UNION ALL
SELECT symbol, window_start, window_end, price, volume, "timestamp", 'stored' AS source FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = l.symbol AND b.window_start = l.window_start)"""

# the stored bars upserted with only the bars a watermarked stream has closed
STREAM_UPSERTED_BARS_SQL = f"""WITH {DECODED_TRADES_CTE}, {bars_cte(60_000, name="all_bars")}, {LATEST_STORED_BARS_CTE},
bars AS (
  SELECT * FROM all_bars
  WHERE epoch_us(window_end) <= (SELECT max(ts_ms) FROM decoded) * 1000 - 600000000
)
SELECT symbol, window_start, window_end, price, volume, "timestamp", 'new' AS source FROM bars
UNION ALL
SELECT symbol, window_start, window_end, price, volume, "timestamp", 'stored' AS source FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = l.symbol AND b.window_start = l.window_start)"""
