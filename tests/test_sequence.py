"""Hot-key splitting must not change any neighbour: compare with a brute-force
computation, on small rows built here, with few, some and all keys cut."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidemark.operators.sequence import NEXT, PIECE, PREV, assign_pieces, with_neighbors


def _events(n_hot=400, n_cold=60, seed=7):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 10, 1)
    out, eid = [], 0
    for user, n in [(42, n_hot), (7, n_hot // 2)] + [(100 + i, rnd.randint(1, 5)) for i in range(n_cold)]:
        for _ in range(n):
            eid += 1
            ts = t0 + dt.timedelta(seconds=rnd.randint(0, 5 * 86400))
            action = rnd.choice(["open", "close", None, "OPEN"])
            out.append((eid, user, action, ts))
            if rnd.random() < 0.05:  # a repeated delivery
                out.append((eid, user, action, ts))
    # ties on the timestamp, ordered by id
    out.append((eid + 1, 42, "open", t0))
    out.append((eid + 2, 42, "close", t0))
    return out


def _brute(rows):
    seen, uniq = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            uniq.append(r)
    by_user = {}
    for r in uniq:
        by_user.setdefault(r[1], []).append(r)
    res = {}
    for evs in by_user.values():
        evs.sort(key=lambda r: (r[3], r[0]))
        for i, r in enumerate(evs):
            nxt = evs[i + 1] if i + 1 < len(evs) else None
            prv = evs[i - 1] if i > 0 else None
            res[r[0]] = (
                (nxt[3], nxt[0], nxt[2]) if nxt else None,
                (prv[3], prv[0], prv[2]) if prv else None,
            )
    return res


@pytest.mark.parametrize(
    "opts",
    [
        {},  # no key is hot
        {"split_rows": 37},  # the two busy users are cut into pieces
        {"split_rows": 2},  # most keys are cut
    ],
)
def test_neighbors_match_brute_force(spark, opts):
    data = _events()
    df = spark.createDataFrame(data, "id bigint, id_user bigint, action string, date_action timestamp_ntz")
    got = with_neighbors(df, "id_user", "date_action", "id", carry=["action"], **opts)
    out = {}
    for r in got.collect():
        assert r["id"] not in out, "repeated delivery kept"
        n, p = r[NEXT], r[PREV]
        out[r["id"]] = (
            (n["date_action"], n["id"], n["action"]) if n else None,
            (p["date_action"], p["id"], p["action"]) if p else None,
        )
    assert out == _brute(data)


def _intervals(seed=3):
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for k in range(30):
        n = 120 if k == 0 else rnd.randint(1, 6)  # key 0 holds most versions
        for i in range(n):
            start = t0 + dt.timedelta(hours=rnd.randint(0, 2000))
            length = dt.timedelta(hours=rnd.choice([0, 1, 5, 50, 400]))
            rows.append((f"sk{k}-{i}", f"k{k}", start, start + length))
    rows.append(("touch-a", "k1", t0, t0 + dt.timedelta(hours=1)))
    rows.append(("touch-b", "k1", t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=2)))
    return rows


def _brute_overlaps(rows):
    out = set()
    for a in rows:
        for b in rows:
            if a is not b and a[1] == b[1] and a[2] < a[3] and b[2] < b[3] and a[2] < b[3] and b[2] < a[3]:
                out.add(a[0])
    return out


@pytest.mark.parametrize("opts", [{}, {"split_rows": 9}, {"split_rows": 2}])
def test_interval_overlaps_match_brute_force(spark, opts):
    from tidemark.operators import scd

    rows = _intervals()
    dim = spark.createDataFrame(
        [(sk, k, None, None, None, f, t) for sk, k, f, t in rows],
        "user_sk string, user_bk string, name string, country string, city string, "
        "_valid_from timestamp_ntz, _valid_to timestamp_ntz",
    )
    got = {r["user_sk"] for r in scd.check_intervals(dim, **opts).where("problem = 'overlap'").collect()}
    assert got == _brute_overlaps(rows)


@pytest.mark.parametrize("split_rows", [100, 2_000])
def test_bursts_and_early_starts_are_cut_by_rows(spark, split_rows):
    """Made-up keys: one has nearly all rows within a minute, one has a first row
    a thousand years before the rest, one has a single time for all rows."""
    t0 = dt.datetime(2026, 10, 1)
    n = 10 * split_rows
    rows = spark.range(n).selectExpr(
        "id",
        "explode(array('burst', 'early', 'tied')) AS key",
    ).selectExpr(
        "id",
        "key",
        f"""CASE WHEN key = 'tied' THEN TIMESTAMP_NTZ '{t0}'
                 WHEN id = 0 AND key = 'early' THEN TIMESTAMP_NTZ '1000-01-01 00:00:00'
                 WHEN id = 0 THEN TIMESTAMP_NTZ '2026-01-01 00:00:00'
                 ELSE TIMESTAMP_NTZ '{t0}' + make_dt_interval(0, 0, 0, id % 60) END AS ts""",
    )
    pieced, was_split = assign_pieces(rows, "key", ["ts", "id"], split_rows)
    assert was_split
    sizes = pieced.groupBy("key", PIECE).count().collect()
    assert sum(r["count"] for r in sizes) == 3 * n
    assert max(r["count"] for r in sizes) <= 2 * split_rows
    assert len(sizes) <= 3 * 15
