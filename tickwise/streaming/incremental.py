"""Incremental form of the indicator preset, for the next bars of one symbol.

Used inside ``applyInPandasWithState``: the state of one symbol is a bounded buffer
(the longest frame of prices, the EMA recurrences and the last MACD lines), so it
stays small however long the stream runs. All bars that arrive together are computed
at once, in arrays. The arithmetic of each bar follows Spark's own window aggregates
(left-to-right sums; the streaming update of the sample variance), so a streamed bar
gets the same values as the batch job.
"""

from __future__ import annotations

import json
from itertools import accumulate

import numpy as np

from tickwise.operators.indicators import Preset


def trailing(values: np.ndarray, n: int, rows: int):
    """For the last ``rows`` of ``values``: the first value of each frame of ``n``, then the second, and so on."""
    first = len(values) - rows - n + 1
    for k in range(first, first + n):
        yield values[k : k + rows]


def trailing_mean(values: np.ndarray, known: np.ndarray, n: int, rows: int) -> np.ndarray:
    """Mean of the known values of each frame, NaN if there are none."""
    total, count = np.zeros(rows), np.zeros(rows)
    for x, ok in zip(trailing(np.where(known, values, 0.0), n, rows), trailing(known, n, rows)):
        total += x
        count += ok
    return total / count


def trailing_stddev(values: np.ndarray, known: np.ndarray, n: int, rows: int) -> np.ndarray:
    """Sample standard deviation of each frame as Spark's aggregate computes it; NaN below 2 values."""
    count, avg, m2 = np.zeros(rows), np.zeros(rows), np.zeros(rows)
    for x, ok in zip(trailing(values, n, rows), trailing(known, n, rows)):
        count += ok
        delta = np.where(ok, x - avg, 0.0)
        delta_n = delta / np.maximum(count, 1.0)
        avg += delta_n
        m2 += delta * (delta - delta_n)
    return np.where(count < 2.0, np.nan, np.sqrt(m2 / (count - 1.0)))


def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a / b``, NaN where ``b`` is 0."""
    return np.where(b == 0, np.nan, a / b)


def padded(saved: list, size: int, new: np.ndarray) -> np.ndarray:
    """The last ``size`` saved values, NaN for those that are missing, followed by the new ones."""
    return np.concatenate([np.full(size - len(saved), np.nan), np.array(saved, float), new])


def try_divide(a, b):
    if a is None or b is None or b == 0:
        return None
    return a / b


class FeatureState:
    """Per-symbol state of the preset; ``steps`` consumes the prices of the next bars."""

    def __init__(self, preset: Preset, saved: str | None = None):
        self.preset = preset
        d = json.loads(saved) if saved else {}
        self.last = d.get("last")
        self.n = d.get("n", 0)
        self.prices = d.get("prices", [])
        self.ema = {int(k): v for k, v in d.get("ema", {}).items()}
        self.lines = d.get("lines", [])
        self.diffs = d.get("diffs", [])
        self.pending = d.get("pending", [])
        p = preset
        self.ema_periods = list(dict.fromkeys(list(p.ema) + [p.macd_fast, p.macd_slow]))
        self.depth = max(
            max(p.sma), p.macd_slow, p.bollinger_n, p.rsi_n + 1, p.volatility_n, max(p.momentum) + 1
        )

    def dump(self) -> str:
        return json.dumps(
            {"last": self.last, "n": self.n, "prices": self.prices, "ema": self.ema,
             "lines": self.lines, "diffs": self.diffs, "pending": self.pending}
        )

    def _ema_steps(self, n: int, prices: list) -> tuple[np.ndarray, np.ndarray]:
        """The EMA of period ``n`` at each of the next bars, and where it is known."""
        value, total, count, broken = self.ema.get(n, [None, 0.0, 0, False])
        out = []
        for x in prices[: max(0, n - self.n)]:  # a mean of all prices so far, up to the period
            if x is not None:
                total += x
                count += 1
            value = total / count if count else None
            out.append(value)
        rest = prices[len(out):]
        if rest and not broken and value is not None:
            a = 2.0 / (n + 1)
            b = 1.0 - a
            whole = rest[: rest.index(None)] if None in rest else rest
            out += [*accumulate(whole, lambda last, x: a * x + b * last, initial=value)][1:]
            value = out[-1] if out else value
        if len(out) < len(prices):  # a missing price ends the average for good
            broken, value = True, None
        self.ema[n] = [value, total, count, broken]
        known = np.zeros(len(prices), bool)
        known[: len(out)] = [v is not None for v in out]
        return np.array(out + [None] * (len(prices) - len(out)), float), known

    def steps(self, new: np.ndarray) -> dict[str, np.ndarray]:
        """Features of the next bars, whose prices are ``new`` (NaN when null), in preset order
        without the calendar fields. Unknown values are NaN."""
        with np.errstate(all="ignore"):
            return self._steps(np.asarray(new, float))

    def _steps(self, new: np.ndarray) -> dict[str, np.ndarray]:
        p, rows = self.preset, len(new)
        prices = padded(self.prices, self.depth, new)
        known = ~np.isnan(prices)
        listed = [x if x == x else None for x in new.tolist()]
        place = self.n + 1 + np.arange(rows)
        out = {}
        means = {n: trailing_mean(prices, known, n, rows) for n in {*p.sma, p.bollinger_n, p.macd_slow}}
        for n in p.sma:
            out[f"sma_{n}"] = means[n]
        emas = {n: self._ema_steps(n, listed) for n in self.ema_periods}
        for n in p.ema:
            out[f"ema_{n}"] = emas[n][0]
        b = p.bollinger_n
        sd = trailing_stddev(prices, known, b, rows)
        out[f"bb_middle_{b}"] = means[b]
        out[f"bb_upper_{b}"] = means[b] + float(p.bollinger_k) * sd
        out[f"bb_lower_{b}"] = means[b] - float(p.bollinger_k) * sd
        both = known[-rows:] & known[-rows - 1 : -1]
        diffs = padded(self.diffs, p.rsi_n, np.where(both, new - prices[-rows - 1 : -1], 0.0))
        gain, loss = np.zeros(rows), np.zeros(rows)
        for up, down in zip(trailing(np.where(diffs > 0.0, diffs, 0.0), p.rsi_n, rows), trailing(np.where(diffs < 0.0, -diffs, 0.0), p.rsi_n, rows)):
            gain += up
            loss += down
        size = np.minimum(place, p.rsi_n)
        gain, loss = gain / size, loss / size
        out[f"rsi_{p.rsi_n}"] = np.where(loss == 0, 100.0, 100.0 - 100.0 / (1.0 + gain / loss))
        out[f"sma_{p.macd_slow}"] = means[p.macd_slow]
        out[f"ema_{p.macd_slow}"] = emas[p.macd_slow][0]
        (fast, has_fast), (slow, has_slow) = emas[p.macd_fast], emas[p.macd_slow]
        line, has_line = fast - slow, has_fast & has_slow
        lines = padded(self.lines, p.macd_signal, line)
        has_lines = np.concatenate([np.zeros(p.macd_signal - len(self.lines), bool), np.array([v is not None for v in self.lines], bool), has_line])
        signal = trailing_mean(lines, has_lines, p.macd_signal, rows)
        out["macd_line"] = line
        out["macd_signal"] = signal
        out["macd_histogram"] = line - signal
        v = p.volatility_n
        out[f"volatility_{v}"] = trailing_stddev(prices, known, v, rows)
        out[f"volatility_pct_{v}"] = ratio(out[f"volatility_{v}"], new) * 100.0
        for k in p.momentum:
            out[f"momentum_{k}"] = (ratio(new, prices[-rows - k : -k]) - 1.0) * 100.0
        self.n += rows
        self.prices = (self.prices + listed)[-self.depth :]
        self.diffs = diffs[-min(self.n, p.rsi_n) :].tolist()
        self.lines = (self.lines + [x if ok else None for x, ok in zip(line.tolist(), has_line.tolist())])[-p.macd_signal :]
        return out

    def step(self, x) -> dict:
        """Features of the next bar alone (price ``x``); None when null or unknown."""
        found = self.steps(np.array([x], float))
        return {name: None if v[0] != v[0] else float(v[0]) for name, v in found.items()}

    def hold(self, row: dict) -> list[dict]:
        """Labelled mode: queue ``row`` and return the rows whose horizons are now known."""
        horizons = self.preset.horizons
        price = row["price"]
        for item in self.pending:
            item["future"].append(price)
        self.pending.append({"row": row, "future": []})
        ready = []
        while self.pending and len(self.pending[0]["future"]) >= max(horizons):
            item = self.pending.pop(0)
            r = dict(item["row"])
            for h in horizons:
                nxt = item["future"][h - 1]
                ch = try_divide(nxt - r["price"], r["price"]) if nxt is not None and r["price"] is not None else None
                pct = ch * 100.0 if ch is not None else None
                r[f"target_price_{h}"] = nxt
                r[f"target_pct_change_{h}"] = pct
                r[f"target_direction_{h}"] = 1 if pct is not None and pct > 0 else 0
            ready.append(r)
        return ready
