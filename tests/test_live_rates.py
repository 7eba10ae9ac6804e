"""The live rate ingest against a plain model of the source, and its restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.support import duck, pandas_rows, rows, same_rows
from tidemark.plans import rates as RT
from tidemark.sources.fetch import live_calls

DAYS = [dt.date(2026, 5, 1) + dt.timedelta(days=n) for n in range(184)]


class Pairs(list):
    """A JSON object with its keys as written."""


def parsed(body):
    try:
        return json.loads(body or "", object_pairs_hook=Pairs)
    except ValueError:
        return None


def model(root):
    """Calls made and rows stored, by reading the source's answers one by one."""
    answers = {(d.date(), b, n): rest for d, b, n, *rest in pandas_rows(duck(root, "SELECT * FROM rate_source"))}
    stored = pandas_rows(duck(root, "SELECT base_currency, date, currency_code, rate_date, rate FROM stored_rates"))
    have = {(r[1].date(), r[0]) for r in stored}
    log, lake = [], list(stored)
    for base in {b for _, b, _ in answers}:
        for day in DAYS:
            if (day, base) in have:
                continue
            clock = 0
            for n in range(1, 7):
                elapsed, status, body = answers.get((day, base, n), (0, None, None))
                doc = parsed(body)
                if elapsed > 10_000:
                    said = "timeout"
                elif status is None:
                    said = "no_answer"
                elif not 200 <= status <= 299:
                    said = "http_error"
                else:
                    said = "ok" if isinstance(doc, Pairs) else "bad_body"
                quiet = said in ("timeout", "no_answer")
                log.append((day, base, n, clock, said, None if quiet else status, None if quiet else body))
                clock += min(elapsed, 10_000) + 60_000
                if said == "ok":
                    lake += accepted(day, base, dict(doc))
                    break
    return log, lake


def accepted(day, base, doc):
    rates, date = doc.get("rates"), doc.get("date")
    if not isinstance(rates, Pairs) or not rates or len(dict(rates)) < len(rates):
        return []
    if any(type(v) not in (int, float) for _, v in rates):
        return []
    if date is not None:
        try:
            date = dt.datetime.strptime(date, "%Y-%m-%d").date()
        except (TypeError, ValueError):
            return []
    return [(base, day, code, date or day, float(v)) for code, v in rates]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_calls_and_lake_match_the_model(spark, data_dir, data):
    root = os.path.join(data_dir, data)
    log, lake = model(root)
    assert log
    same_rows(rows(RT.rates_fetch_missing(spark, root)), log)
    same_rows(rows(RT.rates_live_ingest(spark, root)), lake)


def test_restart_repeats_no_landed_call(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    landing, asked = f"{scratch_dir}/calls", []
    replay = RT._replay(spark, root)

    def source(requests, last=6):
        calls = replay(requests).where(f"call_no <= {last}")
        asked.append(calls.count())
        return calls

    RT.rates_fetch_missing(spark, root, landing, lambda r: source(r, last=2))  # stopped after two calls
    full = RT.rates_fetch_missing(spark, root, landing, source)
    same_rows(rows(full), rows(RT.rates_fetch_missing(spark, root)))
    assert sum(asked) == full.count()
    RT.rates_fetch_missing(spark, root, landing, source)
    assert asked[-1] == 0


def test_settings_and_unfilled_days_are_errors(spark, data_dir):
    root = os.path.join(data_dir, "odd")

    def never(requests):
        raise AssertionError("called")

    for unset in ({"lake_path": ""}, {"bases": ""}):
        with pytest.raises(ValueError):
            RT.rates_live_ingest(spark, root, source=never, **unset)
    with pytest.raises(RT.UnfilledDaysError, match="days have no rates"):
        RT.rates_live_ingest(spark, root, strict=True)


def test_live_source_asks_until_an_object_comes(spark):
    """The answers are made up: a page, then text, then an object."""
    replies = [(503, "<html>"), (200, "busy"), (200, '{"rates":{"AAA":2}}'), (200, "{}")]

    def transport(day, base):
        return replies.pop(0)

    asked = spark.createDataFrame([(DAYS[0], "XXA", 1)], "logical_date date, base_currency string, calls_made int")
    got = live_calls(transport, pause=0)(asked).collect()
    assert [(r["call_no"], r["status"]) for r in got] == [(2, 503), (3, 200), (4, 200)]
