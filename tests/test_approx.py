"""Jobs without an exact SQL answer: approximate counts and percentiles within
their stated error, and the rate forecast on held-out days."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.support import duck
from tidemark.operators import rates as R
from tidemark.plans import rates, sessions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_daily_active_users_within_five_percent(spark, root):
    got = {r["event_date"]: r["active_users_approx"] for r in sessions.approx_daily_active_users(spark, root).collect()}
    exact = {r["event_date"]: r["active_users"] for r in sessions.daily_active_users(spark, root).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n, (d, got[d], n)


def test_duration_percentiles_within_rank_tolerance(spark, root):
    pairs = sessions.session_pairs(spark, root).where("closed").collect()
    by_day: dict = {}
    for p in pairs:
        by_day.setdefault(p["session_date"], []).append(p["duration_seconds"])
    got = sessions.session_duration_percentiles(spark, root).collect()
    assert {r["session_date"] for r in got} == set(by_day)
    for r in got:
        xs = sorted(by_day[r["session_date"]])
        n = len(xs)
        assert r["n_sessions"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            k = math.ceil(q * n)
            lo = max(1, math.floor(k - 0.01 * n))
            hi = min(n, math.ceil(k + 0.01 * n))
            assert xs[lo - 1] - 1e-9 <= r[col] <= xs[hi - 1] + 1e-9, (r["session_date"], col, r[col])


def test_forecast_on_held_out_days(spark, root):
    stored = spark.read.parquet(os.path.join(root, "stored_rates.parquet"))
    last = stored.groupBy("base_currency", "currency_code").agg(F.max("rate_date").alias("_last"))
    history = stored.join(last, ["base_currency", "currency_code"]).where(F.col("rate_date") < F.col("_last")).drop("_last")
    truth = R.one_per_publication(stored.join(last, ["base_currency", "currency_code"]).where(
        F.col("rate_date") == F.col("_last")).drop("_last"))
    fc = R.forecast_next_day(history, "2026-05-01")
    j = fc.join(truth, ["base_currency", "currency_code"]).collect()
    assert j, "no held-out day"
    err = sum(abs(r["forecast_rate"] / r["rate"] - 1) for r in j) / len(j)
    naive = sum(abs(r["last_rate"] / r["rate"] - 1) for r in j) / len(j)
    assert err < 0.05
    assert err <= naive * 1.1 + 1e-6  # no worse than carrying the last value forward


def test_forecast_one_row_per_series(spark, root):
    fc = rates.rate_forecast_next_day(spark, root)
    n_series = duck(root, "SELECT COUNT(DISTINCT (base_currency, currency_code)) FROM stored_rates").iloc[0, 0]
    assert fc.count() == n_series
    assert fc.where(F.dayofweek("forecast_date").isin(1, 7)).count() == 0
