"""User dimension jobs: merges of staging batches, lookups and checks.

The dimension is never updated in place.  A merge commits a new version that
rewrites only the current rows and appends the rows it expired, and holds
the set-aside staging rows of that batch (see
``tidemark.sources.dimension_store``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import quality, scd
from tidemark.sources import storage
from tidemark.sources.dimension_store import DimensionStore
from tidemark.sources.tables import DIM_USER, read_dim_user, read_stg_user, read_table

AS_OF_INSTANT = "2026-01-01 00:00:00"
DIM_COLUMNS = [f.name for f in DIM_USER.fields]


def load_time(staging_batch: DataFrame) -> dt.datetime:
    """The batch's load time (one value per batch; the earliest if several)."""
    value = staging_batch.agg(F.min("batch_ts")).first()[0]
    if value is None:
        raise ValueError("staging batch is empty or has no load time")
    return value


def _store(spark: SparkSession, root: str, out: str) -> DimensionStore:
    return DimensionStore(spark, out, lambda: read_dim_user(spark, root))


def _merge_one(spark: SparkSession, root: str, batch_id: int, null_safe: bool, out: str | None, label: str) -> DataFrame:
    staging = read_stg_user(spark, root).where(F.col("batch_id") == batch_id)
    out = out or storage.fresh_dir(spark, label)
    store = _store(spark, root, out)
    store.apply(staging, load_time(staging), batch_id, null_safe)
    return store.snapshot()


def scd_merge(spark: SparkSession, root: str, batch_id: int = 1, out: str | None = None) -> DataFrame:
    """Merge one staging batch into the dimension (SQL NULL semantics).

    The next dimension is committed as a new version under ``out``, with the
    staging rows set aside in the same commit (``DimensionStore.quarantine``).
    """
    return _merge_one(spark, root, batch_id, False, out, "scd_merge")


def scd_merge_null_safe(spark: SparkSession, root: str, batch_id: int = 1, out: str | None = None) -> DataFrame:
    """Merge one staging batch, treating NULL as a comparable value."""
    return _merge_one(spark, root, batch_id, True, out, "scd_merge_null_safe")


def scd_merge_batches(spark: SparkSession, root: str, out: str | None = None, null_safe: bool = False) -> DataFrame:
    """Apply every staging batch in ``batch_id`` order, each at its own load time.

    One version is committed per batch (version = batch id).  Run again with
    the same ``out`` after a stop, it resumes at the first batch without a
    committed version.  Each merge reads only the current rows of the previous
    version from storage, so neither lineage nor work grows with history.
    """
    out = out or storage.fresh_dir(spark, "scd_merge_batches")
    stg = read_stg_user(spark, root)
    # One row per batch: a handful of rows, fine to bring to the driver.
    batches = stg.groupBy("batch_id").agg(F.min("batch_ts").alias("L")).orderBy("batch_id").collect()
    store = _store(spark, root, out)
    for b in batches:
        bid = b["batch_id"]
        store.apply(stg.where(F.col("batch_id") == bid), b["L"], bid, null_safe)
    return store.snapshot()


def scd_change_report(spark: SparkSession, root: str, batch_id: int = 1) -> DataFrame:
    """new / type2 / type1 / unchanged / rejected per distinct staging key."""
    staging = read_stg_user(spark, root).where(F.col("batch_id") == batch_id)
    return scd.change_report(read_dim_user(spark, root), staging)


def staging_check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Staging keys that are NULL or repeated within a batch."""
    stg = read_stg_user(spark, root)
    return quality.check_primary_key(stg, ["batch_id", "user_bk"]).select(
        "batch_id", "user_bk", "n_rows", "n_distinct"
    )


def dim_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current rows of the dimension, unchanged."""
    return scd.current_rows(read_dim_user(spark, root))


def dim_as_of(spark: SparkSession, root: str, instant=AS_OF_INSTANT) -> DataFrame:
    """The dimension as it stood at ``instant``."""
    return scd.as_of(read_dim_user(spark, root), instant)


def dim_check_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys that are NULL or repeated."""
    return scd.check_surrogate_keys(read_dim_user(spark, root))


def dim_check_current_unique(spark: SparkSession, root: str) -> DataFrame:
    """Business keys with more than one current row."""
    return scd.check_current_unique(read_dim_user(spark, root))


def dim_check_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a missing key or bound, an empty interval or an overlap."""
    return scd.check_intervals(read_dim_user(spark, root))


def dim_changes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Versions started and ended per month, and keys that changed."""
    return scd.changes_by_month(read_dim_user(spark, root))


def dim_history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The churned dimension without versions that repeated identical loads made."""
    return scd.compact_history(read_table(spark, root, "dim_user_churned"))
