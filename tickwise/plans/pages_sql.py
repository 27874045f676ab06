"""DuckDB statements of what the candle-page jobs return, used to test them."""

PAGE_CANDLES_CTE = """
parr AS (
  SELECT page_id, symbol, "interval", end_time, fetched_at, payload,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN payload END AS arr
  FROM candle_pages
),
pel AS (
  SELECT p.page_id, lower(p.symbol) AS symbol, p."interval", (e.k - 1)::INTEGER AS position, e.x
  FROM parr p, unnest(CAST(p.arr AS JSON[])) WITH ORDINALITY AS e(x, k)
  WHERE p.arr IS NOT NULL
),
pcandles AS (
  SELECT page_id, position, symbol,
    try_cast(x ->> 0 AS BIGINT) AS open_time, try_cast(x ->> 1 AS DOUBLE) AS "open",
    try_cast(x ->> 2 AS DOUBLE) AS high, try_cast(x ->> 3 AS DOUBLE) AS low,
    try_cast(x ->> 4 AS DOUBLE) AS "close", try_cast(x ->> 5 AS DOUBLE) AS volume,
    try_cast(x ->> 6 AS BIGINT) AS close_time, try_cast(x ->> 7 AS DOUBLE) AS quote_asset_volume,
    try_cast(x ->> 8 AS BIGINT) AS number_of_trades, try_cast(x ->> 9 AS DOUBLE) AS taker_buy_base_asset_volume,
    try_cast(x ->> 10 AS DOUBLE) AS taker_buy_quote_asset_volume, "interval"
  FROM pel
)"""

PAGE_CANDLES_SQL = f"""WITH {PAGE_CANDLES_CTE}
SELECT * FROM pcandles"""

TRACKED_PAGE_CANDLES_SQL = f"""WITH {PAGE_CANDLES_CTE}
SELECT symbol, open_time, "open", high, low, "close", volume, close_time, quote_asset_volume, number_of_trades,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume, "interval"
FROM pcandles WHERE symbol IN (SELECT lower(trim(symbol)) FROM watchlist)"""

FETCH_AUDIT_SQL = f"""WITH {PAGE_CANDLES_CTE},
el AS (
  SELECT p.symbol, p."interval", p.end_time, c.open_time
  FROM parr p JOIN pcandles c ON c.page_id = p.page_id
),
opens AS (
  SELECT symbol, "interval", end_time, min(open_time) AS first_open, max(open_time) AS last_open, count(*) AS n
  FROM el GROUP BY ALL
),
pages AS (
  SELECT symbol, "interval", end_time, count(*) AS pages, count(*) FILTER (WHERE arr IS NULL) AS error_pages,
    arg_max(payload = '[]', (fetched_at, page_id)) AS ended_empty
  FROM parr GROUP BY ALL
)
SELECT p.symbol, p."interval", p.end_time, p.pages, p.error_pages, coalesce(o.n, 0) AS candles,
  o.first_open, o.last_open, p.ended_empty
FROM pages p LEFT JOIN opens o USING (symbol, "interval", end_time)"""
