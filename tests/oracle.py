"""Compare a Spark result with DuckDB running the SQL statement of the same query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["locations", "payloads", "weather_raw", "weather_cleaned", "weather_daily", "run_audit",
          "backfill_requests"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _by_kind(v, kind):
    v = _norm(v)
    if v is None:
        return None
    if kind == "date":
        return str(v)[:10]
    if kind == "timestamp":
        return str(v)
    if kind in ("double", "float", "int", "bigint", "smallint", "tinyint") or kind.startswith("decimal"):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], kinds: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_by_kind(x, k) for x, k in zip(rec, kinds)))
    return out


def _key(row):
    return tuple((x is None, repr(type(x)), round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def assert_same(spark_df, root: str, sql: str, ordered: bool = False, tol: float = 1e-6, order_cols: int | None = None):
    got = spark_df.toPandas()
    exp = duck(root, sql)
    cols = list(got.columns)
    assert cols == list(exp.columns), (cols, list(exp.columns))
    kinds = [f.dataType.simpleString() for f in spark_df.schema.fields]
    g = rows_of(got, cols, kinds)
    e = rows_of(exp, cols, kinds)
    if ordered:
        n = order_cols or len(cols)
        assert [r[:n] for r in g] == [r[:n] for r in e], "row order differs"
    g = sorted(g, key=_key)
    e = sorted(e, key=_key)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    bad = []
    for a, b in zip(g, e):
        if not _row_eq(a, b, tol):
            bad.append((a, b))
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"


def _val_eq(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:10] == str(b)[:10]
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_val_eq(x, y, tol) for x, y in zip(a, b))
    return a == b


def _row_eq(a, b, tol):
    return all(_val_eq(x, y, tol) for x, y in zip(a, b))
