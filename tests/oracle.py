"""Comparing a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["invoice_lines", "products", "item_vectors", "item_factors", "user_factors",
          "recommendation_lists", "sheet_rows"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else v)
                 for v in row)


def _close(a, b, rel=1e-6, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def assert_same(spark_df, con, sql: str, rel: float = 1e-6, key=None):
    """The Spark frame and the SQL result hold the same rows (any order)."""
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    cols = list(got.columns)
    missing = [c for c in cols if c not in exp.columns]
    assert not missing, f"SQL lacks columns {missing}; has {list(exp.columns)}"
    g, e = _rows(got, cols), _rows(exp, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    if key:
        idx = [cols.index(k) for k in key]
        g.sort(key=lambda r: _key([r[i] for i in idx]))
        e.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        g.sort(key=_key)
        e.sort(key=_key)
    for rg, re_ in zip(g, e):
        assert _close(rg, re_, rel), f"row differs:\n spark {rg}\n sql   {re_}"
    return len(g)
