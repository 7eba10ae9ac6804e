"""Physical-plan checks: pushdown, pruning, shuffle count and no Python in
the query path."""

from __future__ import annotations

import os
import re

import pytest

from tidemark.plans import dimension, rates, sessions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir, spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # print scan details in full
    yield os.path.join(data_dir, "sf0.01")
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_window_filter_reaches_the_scan(spark, root):
    p = plan(sessions.daily_session_hours(spark, root))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(date_action,2026-10-15T00:00)" in scan
    assert "LessThan(date_action,2026-10-25T00:00)" in scan
    assert "received_at" not in scan  # column pruned


def test_session_hours_shuffle_once_for_window_and_sum(spark, root):
    p = plan(sessions.daily_session_hours(spark, root))
    hash_exchanges = re.findall(r"Exchange hashpartitioning", p)
    assert len(hash_exchanges) == 1  # the window's; the sum reuses its partitioning
    assert len(re.findall(r"Exchange rangepartitioning", p)) == 1  # the final order


@pytest.mark.parametrize(
    "job",
    [
        sessions.daily_session_hours,
        sessions.session_pairs,
        sessions.daily_active_users,
        sessions.session_hours_by_location,
        dimension.scd_change_report,
        dimension.dim_check_intervals,
        rates.rates_normalize,
        rates.rates_reconcile_lake,
        rates.cross_rates,
        rates.rate_trend_regression,
    ],
)
def test_no_python_in_query_plans(spark, root, job):
    p = plan(job(spark, root))
    assert not any(node in p for node in PYTHON_NODES), job.__name__


def test_rates_json_validation_stays_in_the_jvm(spark, root):
    p = plan(rates.rates_rejected_days(spark, root))
    assert not any(node in p for node in PYTHON_NODES)
