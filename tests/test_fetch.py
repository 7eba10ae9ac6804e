"""Fetching with retries through a fake in-process transport, ingest errors and the
command line."""

from __future__ import annotations

import datetime as dt
import os
import time

from tidemark.__main__ import main
from tidemark.operators import calls
from tidemark.plans import rates as RP
from tidemark.sources import lake
from tidemark.sources.fetch import HttpTransport, live_calls


class FlakyTransport:
    """Fails a set number of times per request, then answers; picklable."""

    def __init__(self, failures: dict[str, int], status_when_failing=None):
        self.failures = failures
        self.status_when_failing = status_when_failing
        self.calls: dict = {}

    def __call__(self, day: dt.date, base: str):
        n = self.failures.get(base, 0)
        key = (day, base)
        seen = self.calls.get(key, 0)
        self.calls[key] = seen + 1
        # Each task gets its own copy of the transport; attempts of one request
        # run in one task, so the counter is per request as intended.
        if seen < n:
            if self.status_when_failing is None:
                raise OSError("connection reset")
            return self.status_when_failing, '{"message":"nope"}'
        return 200, '{"date":"%s","rates":{"AUD":1.5}}' % day.isoformat()


def requests(spark, bases):
    schema = "logical_date date, base_currency string, calls_made int"
    return spark.createDataFrame([(dt.date(2025, 7, 1), b, 0) for b in bases], schema)


def test_retries_until_success(spark):
    got = live_calls(FlakyTransport({"USD": 5}), pause=0)(requests(spark, ["USD", "EUR"])).collect()
    usd = sorted(r["call_no"] for r in got if r["base_currency"] == "USD")
    assert usd == [1, 2, 3, 4, 5, 6]
    assert [r["status"] for r in got if r["base_currency"] == "EUR"] == [200]
    assert all(r["status"] is None for r in got if r["base_currency"] == "USD" and r["call_no"] < 6)


def test_gives_up_after_six_attempts_then_ingest_rejects(spark, scratch_dir):
    answers = live_calls(FlakyTransport({"USD": 99}, 404), pause=0)(requests(spark, ["USD", "EUR"]))
    landed = f"{scratch_dir}/answers"
    answers.write.parquet(landed)  # land once: the fetch is not repeated by later actions
    got = calls.as_responses(calls.call_log(spark.read.parquet(landed)))
    assert got.where("base_currency = 'USD'").count() == 6
    report = RP.ingest(spark, got, f"{scratch_dir}/lake", "*")
    assert [r["reason"] for r in spark.read.parquet(report.rejected).collect()] == ["fetch_failed"]
    assert [r["base_currency"] for r in lake.read(spark, f"{scratch_dir}/lake").collect()] == ["EUR"]


def test_request_url():
    t = HttpTransport("https://rates.example/api/")
    assert t.url(dt.date(2025, 7, 1), "USD") == "https://rates.example/api/2025-07-01?base=USD"


def test_strict_ingest_raises_after_writing(spark, data_dir, scratch_dir):
    import pytest

    root = os.path.join(data_dir, "odd")
    lake_path = f"{scratch_dir}/lake"
    with pytest.raises(RP.RejectedDaysError) as err:
        RP.rates_etl(spark, root, lake_path=lake_path, strict=True)
    assert "fetch runs produced no rates" in str(err.value)
    assert lake.read(spark, lake_path).count() > 0  # the good days were written first


def test_command_line_lists_jobs(capsys):
    from tidemark.__main__ import jobs, main

    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    for name in ("daily_session_hours", "scd_merge", "rates_etl", "streaming_scd_merge"):
        assert name in listed and name in jobs()


def test_late_answers_and_bodies_that_only_python_reads_are_asked_for_again(spark):
    """The answers are made up: one comes too late, one holds a value that JSON lacks."""
    replies = [(0.2, '{"rates":{"AUD":1}}'), (0, '{"rates":{"AUD":NaN}}'), (0, '{"rates":{"AUD":2}}'), (0, "{}")]

    def transport(day, base):
        lasts, body = replies.pop(0)
        time.sleep(lasts)
        return 200, body

    got = live_calls(transport, pause=0, limit_ms=100)(requests(spark, ["USD"])).collect()
    assert [r["call_no"] for r in got] == [1, 2, 3]


class MadeUpApi:
    """Stands in for HTTP: answers all days of one base, and none of another."""

    def __init__(self, api):
        assert api == "https://rates.example"

    def __call__(self, day, base):
        return (200, '{"rates":{"AUD":1.5,"CAD":1e999}}') if base == "EUR" else (200, '{"rates":{}}')


def test_command_line_fetches_live_and_lists_unfilled_days(spark, data_dir, scratch_dir, capsys):
    root, lake_path = os.path.join(data_dir, "odd"), f"{scratch_dir}/lake"
    run = ["rates_live_ingest", root, "--api", "https://rates.example", "--set", f"lake_path={lake_path}"]
    run += ["--set", "start=2025-07-01", "--set", "end=2025-07-03"]
    assert main([*run, "--set", "bases=EUR"], MadeUpApi) == 0
    assert main([*run, "--set", "bases=EUR,USD"], MadeUpApi) == 1
    said = capsys.readouterr().err
    assert "3 days have no rates" in said and "2025-07-02 USD: no_rates" in said
    stored = {(r["base_currency"], str(r["date"]), r["currency_code"], r["rate"]) for r in lake.read(spark, lake_path).collect()}
    assert stored == {("EUR", f"2025-07-0{d}", c, v) for d in (1, 2, 3) for c, v in (("AUD", 1.5), ("CAD", float("inf")))}


def test_scheduled_ingest_ends_in_an_error_that_lists_rejected_days(data_dir, scratch_dir, capsys):
    root = os.path.join(data_dir, "odd")
    assert main(["rates_etl", root, "--set", f"lake_path={scratch_dir}/lake"]) == 1
    assert "fetch runs produced no rates" in capsys.readouterr().err
    assert main(["rates_etl", root, "--set", f"lake_path={scratch_dir}/lake", "--set", "strict=0"]) == 0
