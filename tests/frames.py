"""Comparing a Spark result with a DuckDB result as unordered row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("raw_prices", "raw_coins", "checked_coins", "chart_payloads", "markets_payloads", "ingest_state", "tracked_coins")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows(values) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in values]


def _sort_key(row: tuple):
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((2, round(v, 6)))
        elif v is None:
            key.append((0, 0))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rel=1e-9, abs_=1e-12) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, expected: duckdb.DuckDBPyRelation | tuple[list[str], list[tuple]],
                     nan_as_null: bool = False) -> None:
    """Same columns and the same multiset of rows, floats compared with a relative tolerance."""
    if isinstance(expected, tuple):
        rcols, rvals = expected
    else:
        rcols, rvals = expected.columns, expected.fetchall()
    assert list(spark_df.columns) == list(rcols), (list(spark_df.columns), list(rcols))
    lrows = sorted(rows(spark_df.collect()), key=_sort_key)
    rrows = sorted(rows(rvals), key=_sort_key)
    if nan_as_null:
        lrows = [tuple(None if v == "NaN" else v for v in r) for r in lrows]
        rrows = [tuple(None if v == "NaN" else v for v in r) for r in rrows]
    assert len(lrows) == len(rrows), f"row counts differ: spark {len(lrows)} vs reference {len(rrows)}"
    for i, (a, b) in enumerate(zip(lrows, rrows)):
        ok = len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n spark     {a}\n reference {b}"
