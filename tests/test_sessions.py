"""Session jobs against DuckDB and hand-made cases."""

from __future__ import annotations

import importlib.resources as res

from tests.support import duck, pandas_rows, rows, same_rows
from tidemark.plans import sessions as plans


def sql(name: str) -> str:
    return res.files("tidemark.plans").joinpath("sql", f"{name}.sql").read_text()


def test_daily_session_hours_matches_duckdb(spark, sf01):
    got = plans.daily_session_hours(spark, sf01)
    exp = duck(sf01, sql("daily_session_hours"))
    same_rows(rows(got), pandas_rows(exp), ordered=True)
