"""Hand-made cases for the rules of each job, built row by row here.

All names, ids, codes and rates below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.functions import rates_json as rj
from tidemark.operators import scd
from tidemark.operators import sessions as ss
from tidemark.plans import rates as RP
from tidemark.sources import lake
from tidemark.sources.tables import RATE_RESPONSES, SESSION_EVENTS

AS_OF = "2025-10-30 12:00:00"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-{s}")


def events(spark, rows):
    data = [(i + 1, u, a, ts(t), ts(t)) for i, (u, a, t) in enumerate(rows)]
    return spark.createDataFrame(data, SESSION_EVENTS)


def hours(df):
    return {(r["id_user"], str(r["session_date"])): r["total_hours"] for r in df.collect()}


SEVERAL_USERS = [
    (11, "open", "10-22 08:10"), (11, "close", "10-22 09:40"),
    (11, "open", "10-26 23:30"), (11, "close", "10-27 00:45"),
    (12, "open", "10-24 13:00"), (12, "open", "10-24 15:00"), (12, "close", "10-24 15:20"),
    (13, "close", "10-25 07:00"), (13, "open", "10-30 10:45"),
    (14, "open", "10-19 10:00"), (14, "close", "10-19 11:00"),
]


def test_sessions_of_several_users(spark):
    got = hours(ss.daily_session_hours(events(spark, SEVERAL_USERS), AS_OF))
    ended = {(11, "2025-10-22"): 1.5, (11, "2025-10-26"): 1.25, (12, "2025-10-24"): 1 / 3}
    running = {(12, "2025-10-24"): 143 + 1 / 3, (13, "2025-10-30"): 1.25}
    assert got == pytest.approx(ended | running)
    assert hours(ss.daily_session_hours(events(spark, SEVERAL_USERS), AS_OF, unclosed="skip")) == pytest.approx(ended)


def test_sessions_come_sorted(spark):
    found = ss.daily_session_hours(events(spark, SEVERAL_USERS), AS_OF).collect()
    got = [(r["id_user"], r["session_date"]) for r in found]
    assert got == sorted(got)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([("open", "10-20 23:00"), ("close", "10-21 01:00")], {}),  # opened before the window
        ([("open", "10-30 11:00"), ("close", "10-31 01:00")], {"2025-10-30": 1.0}),  # closed after it
        ([("open", "10-29 08:00"), ("open", "10-29 09:00"), ("close", "10-29 10:00")], {"2025-10-29": 29.0}),
        ([("open", "10-25 23:00"), ("close", "10-26 01:00")], {"2025-10-25": 2.0}),  # no split at midnight
        ([("open", "10-30 15:00")], {"2025-10-30": -3.0}),  # later today: negative
        ([("open", "10-21 00:00"), ("close", "10-21 01:00"), ("close", "10-21 02:00")], {"2025-10-21": 1.0}),
        ([("open", "10-30 08:00"), (None, "10-30 09:00"), ("close", "10-30 10:00")], {"2025-10-30": 4.0}),
        ([("open", "10-30 10:00"), ("close", "10-30 10:00")], {"2025-10-30": 0.0}),  # tie: lower id first
        ([("close", "10-30 10:00"), ("open", "10-30 10:00")], {"2025-10-30": 2.0}),
        ([("OPEN", "10-30 10:00"), (" open", "10-30 10:30")], {}),  # exact text only
    ],
)
def test_session_rules(spark, rows, expected):
    got = hours(ss.daily_session_hours(events(spark, [(9, a, t) for a, t in rows]), AS_OF))
    assert {d: pytest.approx(v) for (_, d), v in got.items()} == expected


def test_fractions_and_whole_seconds(spark):
    ev = events(spark, [(9, "open", "10-22 08:00:00.900000"), (9, "close", "10-22 08:00:02.100000")])
    assert hours(ss.daily_session_hours(ev, AS_OF))[(9, "2025-10-22")] == pytest.approx(1.2 / 3600)
    assert hours(ss.daily_session_hours(ev, AS_OF, precision="second"))[(9, "2025-10-22")] == pytest.approx(1 / 3600)
    neg = events(spark, [(9, "open", "10-30 12:00:02.700000")])
    assert hours(ss.daily_session_hours(neg, AS_OF, precision="second"))[(9, "2025-10-30")] == pytest.approx(-2 / 3600)


def test_repeated_delivery_counts_once(spark):
    ev = events(spark, [(9, "open", "10-29 08:00"), (9, "close", "10-29 09:00")])
    twice = ev.unionByName(ev)
    assert hours(ss.daily_session_hours(twice, AS_OF)) == {(9, "2025-10-29"): pytest.approx(1.0)}


# ------------------------------------------------------------------ dimension

MIN, END = dt.datetime(1000, 1, 1), dt.datetime(9999, 12, 31, 23, 59, 59)
L = dt.datetime(2025, 10, 30, 12, 0, 0)
DIM = "user_sk string, user_bk string, name string, country string, city string, _valid_from timestamp_ntz, _valid_to timestamp_ntz"
STG = "user_bk string, name string, country string, city string"


def dim_rows(spark, rows):
    return spark.createDataFrame(rows, DIM)


def snapshot(df):
    return sorted(
        (r["user_bk"] or "", r["name"], r["country"], r["city"], str(r["_valid_from"]), str(r["_valid_to"]))
        for r in df.collect()
    )


def small_dimension(spark):
    """A dimension and a staging batch with one key of each kind of change."""
    moved = dt.datetime(2022, 3, 1)
    dim = dim_rows(spark, [
        ("s1", "m-01", "Ada", "Norway", "Bergen", MIN, END),
        ("s2", "m-02", "Bo", "Chile", "Arica", MIN, END),
        ("s3", "m-03", "Cy", "Ghana", "Tamale", MIN, END),
        ("s4", "m-04", "Di", "Malta", "Mdina", MIN, moved),
        ("s5", "m-04", "Di", "Malta", "Rabat", moved, END),
    ])
    stg = spark.createDataFrame([
        ("m-05", "Ed", "Nepal", "Patan"),
        ("m-03", "Cyd", "Ghana", "Accra"),
        ("m-02", "Bo", "Chile", "Arica"),
        ("m-01", "Adele", "Norway", "Bergen"),
    ], STG)
    return dim, stg


def test_merge_of_each_kind(spark):
    dim, stg = small_dimension(spark)
    rows = scd.merge(dim, stg, L).dimension.collect()
    got = {(r["user_bk"], r["name"], r["city"], r["_valid_from"], r["_valid_to"]) for r in rows}
    moved = dt.datetime(2022, 3, 1)
    assert got == {
        ("m-01", "Adele", "Bergen", MIN, END),  # renamed in place
        ("m-02", "Bo", "Arica", MIN, END),
        ("m-03", "Cy", "Tamale", MIN, L),  # ended, with its old name
        ("m-03", "Cyd", "Accra", L, END),
        ("m-04", "Di", "Mdina", MIN, moved),
        ("m-04", "Di", "Rabat", moved, END),
        ("m-05", "Ed", "Patan", L, END),
    }
    keys = [r["user_sk"] for r in rows]
    assert len(set(keys)) == 7 and {"s1", "s2", "s3", "s4", "s5"} <= set(keys)


def test_merge_twice_changes_nothing(spark):
    dim, stg = small_dimension(spark)
    once = scd.merge(dim, stg, L).dimension
    twice = scd.merge(once, stg, L + dt.timedelta(days=1)).dimension
    assert snapshot(once) == snapshot(twice)


@pytest.mark.parametrize(
    "current, staged, default, null_safe",
    [
        (("A", "X", None), ("A", "X", "Q"), "unchanged", "type2"),
        (("A", "X", None), ("B", "X", None), "unchanged", "type1"),
        ((None, "X", "Q"), ("B", "X", "Q"), "unchanged", "type1"),
        (("A", "X", None), ("A", "Y", None), "type2", "type2"),
    ],
)
def test_null_comparisons(spark, current, staged, default, null_safe):
    dim = dim_rows(spark, [("k1", "u1", *current, MIN, END)])
    stg = spark.createDataFrame([("u1", *staged)], STG)
    for mode, expect in [(False, default), (True, null_safe)]:
        rows = scd.merge(dim, stg, L, null_safe=mode).dimension.collect()
        if expect == "unchanged":
            assert [(r["name"], r["_valid_to"]) for r in rows] == [(current[0], END)]
        elif expect == "type1":
            assert [(r["name"], r["_valid_to"]) for r in rows] == [(staged[0], END)]
        else:
            assert sorted((r["_valid_to"], r["name"]) for r in rows)[0] == (L, current[0])
            assert len(rows) == 2


def test_history_keeps_old_name_and_expired_keys_count_as_new(spark):
    dim = dim_rows(spark, [
        ("h", "u1", "A", "X", "P", MIN, dt.datetime(2023, 5, 6)),
        ("c", "u1", "A", "X", "Q", dt.datetime(2023, 5, 6), END),
        ("e", "u2", "A", "X", "Q", MIN, dt.datetime(2024, 1, 1)),
    ])
    stg = spark.createDataFrame([("u1", "B", "X", "Q"), ("u2", "A", "X", "Q")], STG)
    rows = {r["user_sk"]: r for r in scd.merge(dim, stg, L).dimension.collect()}
    assert rows["h"]["name"] == "A" and rows["c"]["name"] == "B"
    new = [r for k, r in rows.items() if k not in ("h", "c", "e")]
    assert [(r["user_bk"], r["_valid_from"]) for r in new] == [("u2", L)]


def test_bad_staging_keys_set_aside(spark):
    dim = dim_rows(spark, [("k", "u1", "A", "X", "Q", MIN, END)])
    stg = spark.createDataFrame(
        [("u1", "B", "X", "Q"), ("u1", "C", "X", "Q"), (None, "D", "X", "Q"), ("u2", "E", "Y", "Z"), ("u2", "E", "Y", "Z")],
        STG,
    )
    res = scd.merge(dim, stg, L)
    assert snapshot(res.dimension) == [("u1", "A", "X", "Q", str(MIN), str(END)), ("u2", "E", "Y", "Z", str(L), str(END))]
    assert sorted((r["user_bk"] or "", r["reason"]) for r in res.rejected.collect()) == [
        ("", "null_key"), ("u1", "repeated_key"), ("u1", "repeated_key")
    ]


# ---------------------------------------------------------------------- rates


def response(i, day, base, body, status=200, run=1, attempt=1):
    return (i, dt.date.fromisoformat(day), base, run, attempt, dt.datetime(2025, 7, 7), status, body)


def test_rate_ingest_rules(spark, scratch_dir):
    body = '{"amount":1.0,"base":"%s","date":%s,"rates":{"AUD":2.25,"BGN":0.75}}'
    resp = spark.createDataFrame([
        response(1, "2025-07-06", "USD", body % ("USD", '"2025-07-04"')),  # a Sunday: Friday's rates
        response(2, "2025-07-01", "USD", body % ("EUR", '"2025-07-01"')),  # base in the body is ignored
        response(3, "2025-07-02", "USD", '{"date":"2025-07-02","rates":{}}'),
        response(4, "2025-07-03", "USD", '{"date":null,"rates":{"AUD":1.5}}'),  # null date: logical date
        response(5, "2025-07-07", "USD", '{"rates":{"AUD":"1,5"}}'),
        response(6, "2025-07-08", "USD", '{"date":"2025-02-30","rates":{"AUD":1.5}}'),
        response(7, "2025-07-09", "USD", '{"rates":{"AUD":1.5,"AUD":1.6}}'),
        response(8, "2025-07-10", "USD", '{"rates":{"AUD":1.5'),
        response(9, "2025-07-11", "USD", '{"message":"not found"}', status=404, attempt=6),
        response(10, "2025-07-12", "USD", None, status=None),
        response(11, "2025-07-12", "USD", '{"rates":{"AUD":2.5}}', attempt=2),  # retried, then fine
    ], RATE_RESPONSES)
    lake_path = f"{scratch_dir}/lake"
    report = RP.ingest(spark, resp, lake_path, "*")
    got = {(str(r["date"]), r["currency_code"]): (str(r["rate_date"]), r["rate"]) for r in lake.read(spark, lake_path).collect()}
    assert got[("2025-07-06", "AUD")] == ("2025-07-04", 2.25)
    assert got[("2025-07-01", "BGN")] == ("2025-07-01", 0.75)
    assert got[("2025-07-03", "AUD")] == ("2025-07-03", 1.5)
    assert got[("2025-07-12", "AUD")] == ("2025-07-12", 2.5)
    assert {d for d, _ in got} == {"2025-07-06", "2025-07-01", "2025-07-03", "2025-07-12"}
    reasons = {str(r["logical_date"]): r["reason"] for r in spark.read.parquet(report.rejected).collect()}
    assert reasons == {
        "2025-07-02": "no_rates", "2025-07-07": "bad_rate", "2025-07-08": "bad_date",
        "2025-07-09": "repeated_code", "2025-07-10": "bad_json", "2025-07-11": "fetch_failed",
    }
    with pytest.raises(RP.RejectedDaysError):
        report.raise_for_rejected(spark)


def test_rerun_replaces_only_its_day(spark, scratch_dir):
    lake_path = f"{scratch_dir}/lake"
    first = spark.createDataFrame([
        response(1, "2025-07-01", "USD", '{"rates":{"AUD":1.0,"CAD":2.0}}'),
        response(2, "2025-07-02", "USD", '{"rates":{"AUD":1.1}}'),
    ], RATE_RESPONSES)
    RP.ingest(spark, first, lake_path, ["USD"])
    rerun = spark.createDataFrame([response(3, "2025-07-01", "USD", '{"rates":{"AUD":3.0}}', run=2)], RATE_RESPONSES)
    RP.ingest(spark, rerun, lake_path, ["USD"], report_path=f"{scratch_dir}/r2")
    got = sorted((str(r["date"]), r["currency_code"], r["rate"]) for r in lake.read(spark, lake_path).collect())
    assert got == [("2025-07-01", "AUD", 3.0), ("2025-07-02", "AUD", 1.1)]


def test_missing_settings_fail_before_reading(spark):
    with pytest.raises(ValueError):
        RP.ingest(spark, None, "", "*")
    with pytest.raises(ValueError):
        RP.ingest(spark, None, "/nowhere", [])


def test_time_helpers(spark):
    from pyspark.sql import functions as F

    from tidemark.functions import temporal as tm

    df = spark.createDataFrame([(ts("10-30 12:00"),)], "t timestamp_ntz")
    r = df.select(
        tm.shift("t", days=-1, hours=2, minutes=30, seconds=1.5).alias("s"),
        tm.elapsed_micros(tm.ntz("2025-10-30 11:59:58.5"), F.col("t")).alias("m"),
    ).first()
    assert r["s"] == dt.datetime(2025, 10, 29, 14, 30, 1, 500000)
    assert r["m"] == 1_500_000
    assert abs((tm.as_datetime("now") - tm.run_clock()).total_seconds()) < 5


def test_random_surrogate_keys_are_unique(spark):
    dim, stg = small_dimension(spark)
    out = scd.merge(dim, stg, L, keys="random").dimension.collect()
    assert len({r["user_sk"] for r in out}) == 7


def test_partition_path():
    assert lake.partition_path("/lake", "USD", dt.date(2025, 7, 6)) == "/lake/base_currency=USD/date=2025-07-06"


def _split_brute(sessions_, as_of):
    out = {}
    for u, o, c in sessions_:
        if c is None:
            c = as_of
        if c <= o:
            key = (u, o.date())
            out[key] = out.get(key, 0) + (c - o) / dt.timedelta(hours=1)
            continue
        t = o
        while t < c:
            nxt = min(c, dt.datetime.combine(t.date() + dt.timedelta(days=1), dt.time()))
            key = (u, t.date())
            out[key] = out.get(key, 0) + (nxt - t) / dt.timedelta(hours=1)
            t = nxt
    return out


def test_split_at_midnight_matches_brute_force(spark):
    rows = [
        (1, "open", "10-21 20:00"), (1, "close", "10-24 02:30"),  # three midnights
        (2, "open", "10-25 22:00"), (2, "close", "10-26 00:00"),  # ends exactly at midnight
        (3, "open", "10-27 10:00"), (3, "close", "10-27 10:00"),  # zero length
        (4, "open", "10-30 15:00"),  # after the clock: negative
        (5, "open", "10-28 23:59:59.5"),  # unclosed: runs to the clock across two midnights
    ]
    got = {
        (r["id_user"], r["session_date"]): r["total_hours"]
        for r in ss.daily_hours_split(ss.pair_sessions(ss.sequenced(events(spark, rows)), AS_OF)).collect()
    }
    expected = _split_brute(
        [(1, ts("10-21 20:00"), ts("10-24 02:30")), (2, ts("10-25 22:00"), ts("10-26 00:00")),
         (3, ts("10-27 10:00"), ts("10-27 10:00")), (4, ts("10-30 15:00"), None),
         (5, ts("10-28 23:59:59.5"), None)],
        ts(AS_OF[5:]),
    )
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v), k


def test_a_day_of_many_codes(spark, scratch_dir):
    import json

    quoted = {f"{a}{b}Q": round(0.25 + i * 1.75 ** (j + 1), 4) for i, a in enumerate("KLMNOP") for j, b in enumerate("VWXYZ")}
    body = json.dumps({"amount": 1.0, "base": "QQQ", "date": "2025-07-01", "rates": quoted})
    resp = spark.createDataFrame([response(1, "2025-07-01", "QQQ", body)], RATE_RESPONSES)
    RP.ingest(spark, resp, f"{scratch_dir}/lake", ["QQQ"])
    got = {r["currency_code"]: r["rate"] for r in lake.read(spark, f"{scratch_dir}/lake").collect()}
    assert got == quoted and len(got) == 30


@pytest.mark.parametrize(
    "rates_json, reason",
    [
        ('{"AUD":"1.5"}', "bad_rate"),  # a number written as text
        ('{"AUD":true}', "bad_rate"),
        ('{"AUD":null}', "bad_rate"),
        ('{"AUD":{"x":1}}', "bad_rate"),
        ('{"AUD":[1]}', "bad_rate"),
        ('{"AUD":-0.5e-3,"BGN":12}', None),
        ('{"A\\":B":1.5}', None),  # a code with an escaped quote
        ('{"AUD":1.5,"AUD":"x"}', "bad_rate"),  # a bad rate is reported before a repeat
        ('{"AUD":1.5,"AUD":1.5}', "repeated_code"),
        ("[]", "no_rates"),
        ('"{}"', "no_rates"),
    ],
)
def test_rate_body_rules(spark, rates_json, reason):
    from pyspark.sql import functions as F

    from tidemark.functions import rates_json as rj

    body = '{"date":"2025-07-01","rates":%s}' % rates_json
    got = spark.createDataFrame([(body,)], "body string").select(rj.rejection(F.lit(200), F.col("body"))).first()[0]
    assert got == reason


def test_many_codes_in_one_body(spark):
    import json

    from pyspark.sql import functions as F

    from tidemark.functions import rates_json as rj

    body = json.dumps({"date": "2025-07-01", "rates": {f"C{i:05d}": 1 + i / 7 for i in range(20000)}})
    df = spark.createDataFrame([(body,)], "body string")
    r = df.select(rj.rejection(F.lit(200), F.col("body")).alias("why"), F.size(rj.rates(F.col("body"))).alias("n")).first()
    assert r["why"] is None and r["n"] == 20000


def test_history_without_repeated_loads(spark):
    def day(n, second=0):
        return dt.datetime(2025, 3, n, 0, 0, second)

    rows = [
        ("a1", "u1", "Old", "X", None, MIN, day(2)),
        ("a2", "u1", "New", "X", None, day(2, 1), day(4)),  # starts a second later: merged
        ("a3", "u1", "New", "X", "Q", day(4), day(6)),
        ("a4", "u1", None, "X", None, day(6), day(8)),  # back again: a run of its own
        ("a5", "u1", "Gap", "X", None, day(8, 2), END),  # two seconds later: not merged
        ("b1", None, "No key", "X", "Q", MIN, END),
        ("b2", "u2", "No end", "X", "Q", MIN, None),
    ]
    out = scd.compact_history(dim_rows(spark, rows))
    merged = ("a1", "u1", "New", "X", None, MIN, day(4))
    assert sorted(map(tuple, out.collect())) == [merged, *rows[2:]]
    assert sorted(map(tuple, scd.compact_history(out).collect())) == [merged, *rows[2:]]


def test_batches_with_one_load_time_get_keys_of_their_own(spark):
    dim, _ = small_dimension(spark)
    stg = spark.createDataFrame([("m-09", "Al", "Peru", "Lima")], STG)
    keys = {r["user_sk"] for b in (1, 2) for r in scd.merge(dim, stg, L, batch=b).dimension.collect() if r["user_bk"] == "m-09"}
    assert len(keys) == 2


@pytest.mark.parametrize(
    "body",
    [
        '{"rates":{"KVQ":1.5}} and more',
        "{'rates':{'KVQ':1.5}}",
        '{"rates":{"K\tQ":1.5}}',
        '{"rates":{"KVQ":1.5}},{"rates":{"KVQ":1.5}}',
    ],
)
def test_bodies_that_are_no_json(spark, body):
    df = spark.createDataFrame([(200, body)], "status int, body string")
    assert df.select(rj.rejection(df.status, df.body)).first()[0] == "bad_json"


def test_text_under_a_code_that_ends_in_a_backslash(spark):
    df = spark.createDataFrame([(200, r'{"rates":{"K\\":"x"}}')], "status int, body string")
    assert df.select(rj.rejection(df.status, df.body)).first()[0] == "bad_rate"
