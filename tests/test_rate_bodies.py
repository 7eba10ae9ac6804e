"""The body validator against a plain-Python model built on the json module,
over many random bodies made up for the test (valid, dirty and broken)."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from pyspark.sql import functions as F

from tidemark.functions import rates_json as rj


def _reject_constant(name):
    raise ValueError(name)


def model(status, body):
    if status is None or not 200 <= status <= 299:
        return "fetch_failed"
    if body is None:
        return "bad_json"
    try:
        doc = json.loads(body, object_pairs_hook=lambda pairs: pairs, parse_constant=_reject_constant)
    except ValueError:
        return "bad_json"
    if not isinstance(doc, list) or (doc and not isinstance(doc[0], tuple)):
        return "bad_json"
    top = dict(doc)
    rates = top.get("rates")
    if not isinstance(rates, list) or not rates or not isinstance(rates[0], tuple):
        return "no_rates"
    if any(isinstance(v, bool) or not isinstance(v, (int, float)) for _, v in rates):
        return "bad_rate"
    codes = [k for k, _ in rates]
    if len(codes) != len(set(codes)):
        return "repeated_code"
    date = top.get("date")
    if date is not None:
        if not isinstance(date, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date):
            return "bad_date"
        try:
            dt.date.fromisoformat(date)
        except ValueError:
            return "bad_date"
    return None


def _value(rnd):
    return rnd.choice([
        lambda: str(round(rnd.uniform(0.001, 2000), rnd.randint(0, 6))),
        lambda: str(rnd.randint(0, 5000)),
        lambda: f"{rnd.uniform(1, 9):.3f}e{rnd.randint(-5, 5)}",
        lambda: "-0.5",
        lambda: rnd.choice(["1e999", "-2E+400"]),
        lambda: rnd.choice(['"Infinity"', '"\\"Infinity\\""', "Infinity", "NaN"]),
        lambda: '"1,25"',
        lambda: '"1.25"',
        lambda: "true",
        lambda: "null",
        lambda: "[1]",
        lambda: '{"x":1}',
    ])()


def _body(rnd):
    codes = [rnd.choice(["AUD", "BGN", "CAD", "EUR", "JPY"]) + ("" if rnd.random() < 0.9 else "X") for _ in range(rnd.randint(0, 5))]
    clean = rnd.random() < 0.5
    if clean:
        codes = list(dict.fromkeys(codes))
    values = [_value(rnd) if rnd.random() < 0.3 else str(round(rnd.uniform(0.1, 500), 4)) for _ in codes]
    rates = "{" + ",".join(f'"{c}":{v}' for c, v in zip(codes, values)) + "}"
    rates = rnd.choice([rates] * 6 + ["null", "[]", '"text"'])
    date = rnd.choice(['"2025-07-01"', '"2025-02-30"', '"2025-7-1"', "null", "20250701", None, '"2024-02-29"'])
    fields = ['"amount":1.0', '"base":"USD"']
    if date is not None:
        fields.append(f'"date":{date}')
    if rnd.random() < 0.9:
        fields.append(f'"rates":{rates}')
    rnd.shuffle(fields)
    text = "{" + ",".join(fields) + "}"
    if rnd.random() < 0.05:
        text = text[: rnd.randint(1, len(text) - 1)]  # cut short
    return rnd.choice([text] * 20 + ["[1,2]", '"abc"', "<html>", None])


def test_validator_matches_model(spark):
    rnd = random.Random(11)
    cases = [(i, rnd.choice([200] * 8 + [201, 404, 500, None]), _body(rnd)) for i in range(600)]
    df = spark.createDataFrame(cases, "i int, status int, body string")
    got = {r["i"]: r["why"] for r in df.select("i", rj.rejection(F.col("status"), F.col("body")).alias("why")).collect()}
    mismatches = [(i, s, b, got[i], model(s, b)) for i, s, b in cases if got[i] != model(s, b)]
    assert not mismatches, mismatches[:5]
    assert len({model(s, b) for _, s, b in cases}) == 7  # every reason and acceptance occur


def test_numbers_beyond_a_double_become_infinite(spark):
    df = spark.createDataFrame([('{"rates":{"AAA":1e999,"BBB":-1e999,"CCC":2}}',)], "body string")
    accepted = df.where(rj.rejection(F.lit(200), F.col("body")).isNull()).select(rj.rates(F.col("body")))
    assert accepted.first()[0] == {"AAA": float("inf"), "BBB": float("-inf"), "CCC": 2.0}
