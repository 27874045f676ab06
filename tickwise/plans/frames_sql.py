"""DuckDB statements of what the exchange-frame jobs return, used to test them."""

FRAME_EVENTS_CTE = """
fobj AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS o
  FROM exchange_frames
),
fev AS (
  SELECT *,
    CASE WHEN json_type(o, '$.e') = 'VARCHAR' THEN o ->> '$.e' END AS e,
    CASE WHEN json_type(o, '$.s') = 'VARCHAR' THEN o ->> '$.s' END AS s,
    CASE WHEN json_type(o, '$.p') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(o ->> '$.p' AS DOUBLE) END AS p,
    CASE WHEN json_type(o, '$.q') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT') THEN try_cast(o ->> '$.q' AS DOUBLE) END AS q,
    CASE WHEN json_type(o, '$.T') IN ('BIGINT', 'UBIGINT') THEN (o ->> '$.T')::BIGINT END AS trade_time,
    CASE WHEN json_type(o, '$.t') IN ('BIGINT', 'UBIGINT') THEN (o ->> '$.t')::BIGINT END AS trade_id,
    CASE WHEN json_type(o, '$.m') = 'BOOLEAN' THEN (o ->> '$.m')::BOOLEAN END AS m
  FROM fobj
),
ftrades AS (
  SELECT frame_id, lower(s) AS symbol, p AS price, q AS quantity, trade_time AS "timestamp", trade_id,
    m AS is_buyer_maker
  FROM fev
  WHERE e = 'trade' AND s IS NOT NULL AND isfinite(p) AND isfinite(q) AND trade_time IS NOT NULL
    AND trade_id IS NOT NULL AND m IS NOT NULL
)"""

TRADE_EVENT_FRAMES_SQL = f"""WITH {FRAME_EVENTS_CTE}
SELECT frame_id, payload FROM fev WHERE e = 'trade'"""

EXCHANGE_TRADES_SQL = f"""WITH {FRAME_EVENTS_CTE}
SELECT * FROM ftrades"""

TRACKED_EXCHANGE_TRADES_SQL = f"""WITH {FRAME_EVENTS_CTE}
SELECT symbol, price, quantity, "timestamp", trade_id, is_buyer_maker FROM ftrades
WHERE symbol IN (SELECT lower(trim(symbol)) FROM watchlist)"""

FRAME_KIND_COUNTS_SQL = f"""WITH {FRAME_EVENTS_CTE},
k AS (
  SELECT session_id,
    CASE WHEN o IS NULL THEN 'malformed'
         WHEN json_type(o, '$.e') = 'VARCHAR' THEN o ->> '$.e'
         WHEN json_exists(o, '$.result') THEN 'ack'
         WHEN json_exists(o, '$.code') THEN 'error'
         ELSE 'other' END AS kind
  FROM fobj
)
SELECT session_id, kind, count(*) AS frames FROM k GROUP BY session_id, kind"""

SESSION_COVERAGE_SQL = """WITH s AS (
  SELECT session_id, min(received_at) AS first_frame, max(received_at) AS last_frame, count(*) AS frames
  FROM exchange_frames GROUP BY session_id
)
SELECT session_id, timezone('UTC', first_frame) AS first_frame, timezone('UTC', last_frame) AS last_frame, frames,
  ((epoch_us(lead(first_frame) OVER (ORDER BY first_frame, session_id)) - epoch_us(last_frame)) // 1000)::BIGINT
    AS gap_after_ms
FROM s"""
