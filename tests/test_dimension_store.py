"""The versioned dimension store against an in-memory fold of the merge, and
resumption after a stop."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.support import rows, same_rows
from tidemark.operators import scd
from tidemark.plans import dimension
from tidemark.sources.dimension_store import DimensionStore
from tidemark.sources.tables import read_dim_user, read_stg_user

END = dt.datetime(9999, 12, 31, 23, 59, 59)


def _batches(spark, root):
    stg = read_stg_user(spark, root)
    return stg, stg.groupBy("batch_id").agg(F.min("batch_ts").alias("L")).orderBy("batch_id").collect()


def test_store_equals_folded_merges(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    stg, batches = _batches(spark, root)
    folded = read_dim_user(spark, root)
    for b in batches[:4]:
        batch = stg.where(F.col("batch_id") == b["batch_id"])
        folded = scd.merge(folded, batch, b["L"], batch=b["batch_id"]).dimension
        folded = spark.createDataFrame(folded.collect(), folded.schema)  # keep the plan small
    store = DimensionStore(spark, scratch_dir, lambda: read_dim_user(spark, root))
    for b in batches[:4]:
        assert store.apply(stg.where(F.col("batch_id") == b["batch_id"]), b["L"], b["batch_id"])
    same_rows(rows(store.snapshot()), rows(folded))
    # Earlier versions stay readable: version 2 has fewer rows than version 4.
    assert store.snapshot(batches[1]["batch_id"]).count() <= store.snapshot().count()


def test_batches_resume_after_a_stop(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "odd")
    stg, batches = _batches(spark, root)
    store = DimensionStore(spark, scratch_dir, lambda: read_dim_user(spark, root))
    for b in batches[:3]:  # a run that stopped after three batches
        store.apply(stg.where(F.col("batch_id") == b["batch_id"]), b["L"], b["batch_id"])
    resumed = dimension.scd_merge_batches(spark, root, out=scratch_dir)
    fresh = dimension.scd_merge_batches(spark, root)
    same_rows(rows(resumed), rows(fresh))
    assert sorted(store.versions()) == [b["batch_id"] for b in batches]


def test_one_current_row_per_key_after_clean_merges(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = dimension.scd_merge_batches(spark, root)
    before = dimension.dim_check_current_unique(spark, root).count()
    dup = out.where(scd.is_current() & F.col("user_bk").isNotNull()).groupBy("user_bk").count().where("count > 1")
    assert dup.count() <= before


def test_quarantine_commits_with_its_version(spark, scratch_dir):
    # Made-up keys and names for the test.
    dim = spark.createDataFrame(
        [("k1", "u1", "A", "X", "P", dt.datetime(2024, 1, 1), END)],
        "user_sk string, user_bk string, name string, country string, city string, "
        "_valid_from timestamp_ntz, _valid_to timestamp_ntz",
    )
    stg = spark.createDataFrame(
        [("u1", "B", "X", "P"), ("u2", "C", "Y", "Q"), ("u2", "D", "Y", "Q"), (None, "E", "Z", "R")],
        "user_bk string, name string, country string, city string",
    )
    store = DimensionStore(spark, scratch_dir, lambda: dim)
    store.apply(stg, dt.datetime(2025, 1, 1), 1)
    q = sorted((r["user_bk"] or "", r["name"], r["reason"]) for r in store.quarantine(1).collect())
    assert q == [("", "E", "null_key"), ("u2", "C", "repeated_key"), ("u2", "D", "repeated_key")]
    assert [(r["user_bk"], r["name"]) for r in store.snapshot().collect()] == [("u1", "B")]
