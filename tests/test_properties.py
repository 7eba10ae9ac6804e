"""Randomized checks against plain-Python models of the rules.

Inputs are small random tables built here (made up for the tests), with
NULLs, repeated rows, repeated keys and equal timestamps drawn on purpose.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import scd
from tidemark.operators import sessions as ss
from tidemark.sources.tables import SESSION_EVENTS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

END = dt.datetime(9999, 12, 31, 23, 59, 59)
START = dt.datetime(2025, 1, 1)
L = dt.datetime(2025, 6, 1, 12, 0, 0)
DIM = "user_sk string, user_bk string, name string, country string, city string, _valid_from timestamp_ntz, _valid_to timestamp_ntz"
STG = "user_bk string, name string, country string, city string"

keys = st.sampled_from(["a", "b", "c", "d", None])
vals = st.sampled_from(["x", "y", None])
dim_rows = st.lists(st.tuples(keys, vals, vals, vals, st.booleans()), max_size=8)
stg_rows = st.lists(st.tuples(keys, vals, vals, vals), max_size=8)


def _differs(a, b, null_safe):
    return a != b if null_safe else (a is not None and b is not None and a != b)


def _equal(a, b, null_safe):
    return a == b if null_safe else (a is not None and b is not None and a == b)


def model_merge(dim, stg, null_safe):
    distinct = set(stg)
    per_key = {}
    for r in distinct:
        per_key.setdefault(r[0], []).append(r)
    accepted = {k: rs[0] for k, rs in per_key.items() if k is not None and len(rs) == 1}
    out = []
    for sk, k, name, country, city, vf, vt in dim:
        if vt == END and k is not None and k in accepted:
            _, s_name, s_country, s_city = accepted[k]
            t2 = _differs(country, s_country, null_safe) or _differs(city, s_city, null_safe)
            same2 = _equal(country, s_country, null_safe) and _equal(city, s_city, null_safe)
            if t2:
                vt = L
            elif same2 and _differs(name, s_name, null_safe):
                name = s_name
        out.append((sk, k, name, country, city, vf, vt))
    still = {r[1] for r in out if r[6] == END and r[1] is not None}
    for k, (_, n, c, ci) in accepted.items():
        if k not in still:
            out.append((None, k, n, c, ci, L, END))
    return out


def _canon(rows, kept_sks):
    return sorted(
        (r[0] if r[0] in kept_sks else "", *[("" if v is None else v) for v in r[1:5]], r[5], r[6]) for r in rows
    )


@SETTINGS
@given(dim_rows, stg_rows, st.booleans())
def test_merge_matches_model(spark, drows, srows, null_safe):
    dim = [
        (f"sk{i}", k, n, c, ci, START, END if cur else dt.datetime(2025, 3, 1))
        for i, (k, n, c, ci, cur) in enumerate(drows)
    ]
    got = scd.merge(spark.createDataFrame(dim, DIM), spark.createDataFrame(srows, STG), L, null_safe=null_safe)
    got_rows = [tuple(r) for r in got.dimension.collect()]
    sks = {r[0] for r in dim}
    assert _canon(got_rows, sks) == _canon(model_merge(dim, srows, null_safe), sks)
    # Merging the same batch again changes nothing.
    again = scd.merge(got.dimension, spark.createDataFrame(srows, STG), L + dt.timedelta(days=1), null_safe=null_safe)
    assert sorted(map(tuple, again.dimension.collect())) == sorted(got_rows)


actions = st.sampled_from(["open", "close", None, "OPEN", " close"])
offsets = st.integers(min_value=0, max_value=40)
events = st.lists(st.tuples(st.sampled_from([1, 2, 3]), actions, offsets), max_size=25)


def model_hours(rows, as_of):
    seen, uniq = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            uniq.append(r)
    out = {}
    by_user = {}
    for r in uniq:
        by_user.setdefault(r[1], []).append(r)
    for evs in by_user.values():
        evs.sort(key=lambda r: (r[3], r[0]))
        for i, (eid, user, action, t) in enumerate(evs):
            if action != "open":
                continue
            nxt = evs[i + 1] if i + 1 < len(evs) else None
            end = nxt[3] if nxt is not None and nxt[2] == "close" else as_of
            key = (user, t.date())
            out[key] = out.get(key, 0) + (end - t) / dt.timedelta(hours=1)
    return out


@SETTINGS
@given(events, st.booleans())
def test_daily_hours_match_model(spark, evs, repeat):
    base = dt.datetime(2025, 10, 29, 20, 0)
    rows = [(i + 1, u, a, base + dt.timedelta(hours=o)) for i, (u, a, o) in enumerate(evs)]
    if repeat and rows:
        rows = rows + rows[: len(rows) // 2]  # repeated deliveries
    as_of = dt.datetime(2025, 10, 31, 6, 0)
    df = spark.createDataFrame([(*r, r[3]) for r in rows], SESSION_EVENTS)
    got = {
        (r["id_user"], r["session_date"]): r["total_hours"]
        for r in ss.daily_totals(ss.pair_sessions(ss.sequenced(df, split_rows=3), as_of)).collect()
    }
    exp = model_hours(rows, as_of)
    assert set(got) == set(exp)
    for k in exp:
        assert abs(got[k] - exp[k]) < 1e-9
