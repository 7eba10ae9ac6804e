"""Rates valid on given days, against a search through all stored ones."""

from __future__ import annotations

import datetime as dt
import random

from tidemark.operators.rates import rates_on


def test_latest_usable_rate_up_to_the_day(spark):
    rng = random.Random(2)
    day = lambda: dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(60))
    stored = {(b, c, day()): rng.choice([1.5, 2.0, 0.0, -1.0, float("inf"), float("nan")]) for b in "xy" for c in "pq" for _ in range(20)}
    wanted = [(rng.choice("xyz"), rng.choice(["p", "q", None]), day()) for _ in range(300)]
    wanted += [("x", "p", dt.date(9999, 12, 31)), ("x", "p", dt.date(1, 1, 1)), ("x", "p", None)]
    got = rates_on(
        spark.createDataFrame(wanted, "base_currency string, currency_code string, day date"),
        spark.createDataFrame([(*k, v) for k, v in stored.items()], "base_currency string, currency_code string, date date, rate double"),
    )
    expected = {}
    for base, code, on in wanted:
        known = [d for (b, c, d), v in stored.items() if (b, c) == (base, code) and on and d <= on and 0 < v < float("inf")]
        if known:
            expected[base, code, on] = (stored[base, code, max(known)], max(known))
    rows = got.collect()
    assert {(r.base_currency, r.currency_code, r.day): (r.rate, r.source_date) for r in rows} == expected
    assert len(rows) == len(expected)
