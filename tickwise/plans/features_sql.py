"""DuckDB statements of what the indicator jobs return, used to test them.

The preset is written once as a template over a relation ``series`` (keys,
"timestamp", price and passthrough columns); the EMA is a recursive CTE that walks
each series row by row, the plain definition of the recurrence.
"""

from __future__ import annotations

from tickwise.plans.trades_sql import DECODED_TRADES_CTE, bars_cte, trade_candles_cte

EMA_PERIODS = (3, 6, 12, 24, 72, 9)


def _q(name: str) -> str:
    return f'"{name}"'


def preset_ctes(keys, prefix: str = "f", source: str = "series") -> str:
    """CTEs ``{prefix}_base``, ``{prefix}_rec``, ``{prefix}_win`` and ``{prefix}_all`` over
    ``source``; the last holds every preset column, labels included."""
    k = ", ".join(_q(c) for c in keys)
    on = " AND ".join(f"b.{_q(c)} = r.{_q(c)}" for c in keys)
    seed = ", ".join(f"_warm AS e{n}" for n in EMA_PERIODS)
    steps = []
    for n in EMA_PERIODS:
        a = 2.0 / (n + 1)
        steps.append(
            f"CASE WHEN b._i <= {n} THEN b._warm ELSE {a!r}::DOUBLE * b.price + {1.0 - a!r}::DOUBLE * r.e{n} END"
        )
    rk = ", ".join(f"b.{_q(c)}" for c in keys)
    w = f'PARTITION BY {k} ORDER BY "timestamp"'

    def trail(n):
        return f"(w ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"

    sma = ",\n    ".join(f"avg(price) OVER {trail(n)} AS sma_{n}" for n in (3, 6, 12, 24, 72, 9))
    mom = ",\n    ".join(
        f"(price / nullif(lag(price, {m}) OVER w, 0) - 1) * 100 AS momentum_{m}" for m in (1, 3, 6, 12))
    return f"""
{prefix}_base AS (
  SELECT *, row_number() OVER w AS _i, avg(price) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _warm
  FROM {source} WINDOW w AS ({w})
),
{prefix}_rec AS (
  SELECT {k}, _i, {seed} FROM {prefix}_base WHERE _i = 1
  UNION ALL
  SELECT {rk}, b._i, {", ".join(steps)}
  FROM {prefix}_rec r JOIN {prefix}_base b ON {on} AND b._i = r._i + 1
),
{prefix}_win AS (
  SELECT b.*, {", ".join(f"r.e{n} AS ema_{n}" for n in EMA_PERIODS)},
    hour(b."timestamp")::INTEGER AS hour_of_day, (dayofweek(b."timestamp") + 1)::INTEGER AS day_of_week,
    dayofmonth(b."timestamp")::INTEGER AS day_of_month, month(b."timestamp")::INTEGER AS "month",
    CASE WHEN dayofweek(b."timestamp") IN (0, 6) THEN 1 ELSE 0 END::INTEGER AS is_weekend
  FROM {prefix}_base b JOIN {prefix}_rec r ON {on} AND b._i = r._i
),
{prefix}_l1 AS (
  SELECT *,
    {sma},
    avg(price) OVER {trail(24)} AS bb_middle_24,
    stddev_samp(price) OVER {trail(24)} AS _sd24,
    coalesce(price - lag(price) OVER w, 0) AS _d,
    ema_3 - ema_9 AS macd_line,
    stddev_samp(price) OVER {trail(6)} AS volatility_6,
    {mom},
    lead(price, 1) OVER w AS target_price_1,
    lead(price, 3) OVER w AS target_price_3,
    lead(price, 6) OVER w AS target_price_6
  FROM {prefix}_win WINDOW w AS ({w})
),
{prefix}_all AS (
  SELECT *,
    bb_middle_24 + 2 * _sd24 AS bb_upper_24, bb_middle_24 - 2 * _sd24 AS bb_lower_24,
    CASE WHEN avg(greatest(-_d, 0)) OVER {trail(14)} = 0 THEN 100.0
         ELSE 100 - 100 / (1 + avg(greatest(_d, 0)) OVER {trail(14)} / avg(greatest(-_d, 0)) OVER {trail(14)}) END AS rsi_14,
    avg(macd_line) OVER {trail(4)} AS macd_signal,
    macd_line - avg(macd_line) OVER {trail(4)} AS macd_histogram,
    volatility_6 / nullif(price, 0) * 100 AS volatility_pct_6,
    (target_price_1 - price) / nullif(price, 0) * 100 AS target_pct_change_1,
    CASE WHEN (target_price_1 - price) / nullif(price, 0) * 100 > 0 THEN 1 ELSE 0 END::INTEGER AS target_direction_1,
    (target_price_3 - price) / nullif(price, 0) * 100 AS target_pct_change_3,
    CASE WHEN (target_price_3 - price) / nullif(price, 0) * 100 > 0 THEN 1 ELSE 0 END::INTEGER AS target_direction_3,
    (target_price_6 - price) / nullif(price, 0) * 100 AS target_pct_change_6,
    CASE WHEN (target_price_6 - price) / nullif(price, 0) * 100 > 0 THEN 1 ELSE 0 END::INTEGER AS target_direction_6
  FROM {prefix}_l1 WINDOW w AS ({w})
)"""


FEATURES = (
    "hour_of_day, day_of_week, day_of_month, \"month\", is_weekend, sma_3, sma_6, sma_12, sma_24, sma_72, "
    "ema_3, ema_6, ema_12, ema_24, ema_72, bb_middle_24, bb_upper_24, bb_lower_24, rsi_14, sma_9, ema_9, "
    "macd_line, macd_signal, macd_histogram, volatility_6, volatility_pct_6, momentum_1, momentum_3, "
    "momentum_6, momentum_12"
)
LABELS = "target_price_1, target_pct_change_1, target_direction_1"
BAR_COLS = 'symbol, window_start, window_end, price, volume, "timestamp"'
MODEL = (
    'symbol, "timestamp", price, volume, sma_3, sma_6, sma_12, sma_24, sma_72, ema_3, ema_6, ema_12, ema_24, '
    "ema_72, rsi_14, bb_upper_24 AS bb_upper, bb_lower_24 AS bb_lower, bb_middle_24 AS bb_middle, "
    "macd_line AS macd, macd_signal, macd_histogram AS macd_hist, volatility_6, volatility_pct_6, momentum_1, "
    "momentum_3, momentum_6, momentum_12, hour_of_day, day_of_week, is_weekend, target_pct_change_1"
)


def _bar_features(bar_ms: int, select: str, where: str = "") -> str:
    return f"""WITH RECURSIVE {DECODED_TRADES_CTE}, {bars_cte(bar_ms, name="series")}, {preset_ctes(["symbol"])}
SELECT {select} FROM f_all {where}"""


FOUR_HOUR = 14_400_000

SMA_SQL = _bar_features(FOUR_HOUR, 'symbol, "timestamp", price, sma_3, sma_6, sma_12, sma_24, sma_72')
EMA_SQL = _bar_features(FOUR_HOUR, 'symbol, "timestamp", price, ema_3, ema_6, ema_12, ema_24, ema_72')
BOLLINGER_SQL = _bar_features(FOUR_HOUR, 'symbol, "timestamp", price, bb_middle_24, bb_upper_24, bb_lower_24')
RSI_SQL = _bar_features(FOUR_HOUR, 'symbol, "timestamp", price, rsi_14')
MACD_SQL = _bar_features(FOUR_HOUR, 'symbol, "timestamp", price, ema_9, macd_line, macd_signal, macd_histogram')
VOLATILITY_SQL = _bar_features(FOUR_HOUR, 'symbol, "timestamp", price, volatility_6, volatility_pct_6')
MOMENTUM_SQL = _bar_features(FOUR_HOUR, 'symbol, "timestamp", price, momentum_1, momentum_3, momentum_6, momentum_12')
TARGETS_SQL = _bar_features(FOUR_HOUR, f'symbol, "timestamp", price, {LABELS}')
MULTI_HORIZON_TARGETS_SQL = _bar_features(
    FOUR_HOUR,
    'symbol, "timestamp", price, target_price_1, target_pct_change_1, target_direction_1, target_price_3, '
    "target_pct_change_3, target_direction_3, target_price_6, target_pct_change_6, target_direction_6",
)
BAR_SMA_MOMENTUM_SQL = _bar_features(FOUR_HOUR, "symbol, window_start, price, sma_6, momentum_1")
FOUR_HOUR_FEATURES_SQL = _bar_features(FOUR_HOUR, f"{BAR_COLS}, {FEATURES}, {LABELS}")
MINUTE_FEATURES_SQL = _bar_features(60_000, f"{BAR_COLS}, {FEATURES}, {LABELS}")
FOUR_HOUR_TRAINING_SQL = f"""SELECT * FROM ({_bar_features(FOUR_HOUR, MODEL)}) t
WHERE COLUMNS(*) IS NOT NULL"""
LATEST_FOUR_HOUR_FEATURES_SQL = _bar_features(
    FOUR_HOUR, f"{BAR_COLS}, {FEATURES}",
    'QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1')

TRADE_CANDLE_FEATURES_SQL = f"""WITH RECURSIVE {DECODED_TRADES_CTE}, {trade_candles_cte()},
series AS (SELECT symbol, open_time, make_timestamp(open_time * 1000) AS "timestamp", "close" AS price, volume FROM candles),
{preset_ctes(["symbol"])}
SELECT symbol, open_time, "timestamp", price, volume, {FEATURES}, {LABELS} FROM f_all"""


def _closed_minute_bar_features(select: str, where: str = "") -> str:
    """The preset over the one-minute bars a watermarked stream has closed."""
    return f"""WITH RECURSIVE {DECODED_TRADES_CTE}, {bars_cte(60_000, name="all_bars")},
series AS (
  SELECT * FROM all_bars
  WHERE epoch_us(window_end) <= (SELECT max(ts_ms) FROM decoded) * 1000 - 600000000
),
{preset_ctes(["symbol"])}
SELECT {select} FROM f_all {where}"""


STREAMED_FEATURES_SQL = _closed_minute_bar_features(f"{BAR_COLS}, {FEATURES}")
STREAMED_LABELLED_FEATURES_SQL = _closed_minute_bar_features(
    f"{BAR_COLS}, {FEATURES}, {LABELS}",
    'QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) > 1')

STREAMED_CANDLE_FEATURES_SQL = f"""WITH RECURSIVE {DECODED_TRADES_CTE}, {trade_candles_cte()},
series AS (
  SELECT symbol, open_time, make_timestamp(open_time * 1000) AS "timestamp", "close" AS price, volume FROM candles
  WHERE close_time + 1 <= (SELECT max(ts_ms) FROM decoded) - 600000
),
{preset_ctes(["symbol"])}
SELECT symbol, open_time, "timestamp", price, volume, {FEATURES} FROM f_all"""
