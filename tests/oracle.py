"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if not isinstance(v, (str, bytes, list, tuple, dict)) and pd.isna(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        return _norm_value(pd.Timestamp(v))
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        return v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm_value(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and expected rows (empty when equal as multisets)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        common = [c for c in got.columns if c in expected.columns]
        got, expected = got[common], expected[common]
    a, b = _rows(got), _rows(expected)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
        return problems
    for ra, rb in zip(a, b):
        bad = [i for i, (x, y) in enumerate(zip(ra, rb)) if not _close(x, y, rel, abs_tol)]
        if bad:
            cols = list(got.columns)
            problems.append("; ".join(f"{cols[i]}: {ra[i]!r} vs {rb[i]!r}" for i in bad) + f" | row {ra[:3]}")
            if len(problems) >= limit:
                break
    return problems
