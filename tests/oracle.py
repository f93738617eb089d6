"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Runs ``sql`` with every Parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, np.generic):
        return v.item()
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple(
        (x is None, "" if x is None else (float(x) if isinstance(x, (int, float)) else str(x)))
        if not isinstance(x, (int, float)) or isinstance(x, bool)
        else (False, float(x))
        for x in row
    )


def assert_same(spark_df, duck: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9, ordered: bool = False) -> None:
    """Same columns and the same multiset of rows, floats within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck.columns), (list(got.columns), list(duck.columns))
    a, b = rows(got), rows(duck)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, v) in enumerate(zip(x, y)):
            numeric = isinstance(u, (int, float)) and isinstance(v, (int, float))
            numeric = numeric and not isinstance(u, bool) and not isinstance(v, bool)
            if isinstance(u, float) or isinstance(v, float) or (u is None) != (v is None) or numeric:
                if u is None or v is None:
                    assert u is None and v is None, (i, got.columns[j], x, y)
                else:
                    assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_), (i, got.columns[j], x, y)
            else:
                assert u == v, (i, got.columns[j], x, y)
