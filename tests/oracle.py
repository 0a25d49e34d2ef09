"""Compare a Spark result with the same query run by DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("feed_actions", "message_actions", "posts", "campaigns", "experiments",
          "acquisitions")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(df: pd.DataFrame):
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm(x) if not (isinstance(x, float) and math.isnan(x)) else None
                          for x in rec))
    return rows


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((0, float(v), ""))
        else:
            out.append((0, 0.0, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-7, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if (isinstance(a, float) or isinstance(b, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, sql: str, folder: str, float_cols_round: int = 6):
    """Row count, column names and values (floats rounded) must agree."""
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))

    def rounded(df):
        out = []
        for row in _rows(df):
            out.append(tuple(round(v, float_cols_round) if isinstance(v, float) else v
                             for v in row))
        return sorted(out, key=_key)

    g, w = rounded(got), rounded(want)
    for i, (a, b) in enumerate(zip(g, w)):
        for j, (x, y) in enumerate(zip(a, b)):
            ok = _close(x, y, abs_=10 ** -float_cols_round * 2)
            if not ok and hasattr(x, "isoformat") and hasattr(y, "isoformat"):
                ok = str(x)[:19] == str(y)[:19]
            assert ok, f"row {i} col {got.columns[j]}: spark={x!r} duckdb={y!r}\n{a}\n{b}"
