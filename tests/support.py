"""Comparison helpers: Spark results against DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("session_events", "dim_user", "stg_user", "rate_responses", "stored_rates", "payments", "rate_source")


def duck(root: str, sql: str, tables=TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def rows(df) -> list[tuple]:
    """Collect a Spark DataFrame as plain tuples (collect keeps years 1000 and 9999)."""
    return [tuple(r) for r in df.collect()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def pandas_rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _canon(v):
    """Dates become midnight datetimes, so a DuckDB date read through pandas
    (which turns dates into timestamps) compares equal to a Spark date."""
    v = _norm(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _as_date(v):
    if isinstance(v, dt.datetime):
        assert v.time() == dt.time(), v
        return v.date()
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-9, ordered: bool = False):
    """Assert two row lists are equal as multisets (or sequences), floats approx."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = [tuple(_canon(v) for v in r) for r in actual]
    e = [tuple(_canon(v) for v in r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), (x, y)
        for u, v in zip(x, y):
            u, v = _norm(u), _norm(v)
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (i, x, y)
                assert math.isclose(u, v, rel_tol=rel, abs_tol=abs_), (i, x, y)
            elif isinstance(u, dt.date) and isinstance(v, dt.date) and type(u) is not type(v):
                assert _as_date(u) == _as_date(v), (i, x, y)
            else:
                assert u == v, (i, x, y)
