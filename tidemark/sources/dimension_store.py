"""A versioned dimension stored as append-only history plus current rows.

A merge can only change current rows (expire them, overwrite their type 1
attributes) and add new ones; every other version is history that never
changes again.  So each merge reads just the current rows of the previous
version and writes one version folder with two parts:

* ``slot=current``: the current rows after the merge;
* ``slot=closed``: the rows this merge expired;
* ``slot=quarantine``: the staging rows set aside, with their ``reason``.

All parts are written by one job, so the version commits atomically (its
``_SUCCESS`` marker, see ``tidemark.sources.snapshots``), quarantine
included.  The whole
dimension at version ``N`` is the history of the base table, the closed parts
of versions up to ``N`` and the current part of version ``N``.  The cost of a
merge grows with the number of keys, not with the length of their history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import scd
from tidemark.sources import snapshots
from tidemark.sources.tables import DIM_USER

PART = "slot"
COLUMNS = [f.name for f in DIM_USER.fields]
QUARANTINE_SCHEMA = T.StructType([*DIM_USER.fields, T.StructField("reason", T.StringType())])


class DimensionStore:
    def __init__(self, spark: SparkSession, root: str, base: Callable[[], DataFrame], spec: scd.DimensionSpec = scd.USER_DIM):
        self.spark = spark
        self.root = root
        self.base = base
        self.spec = spec

    @property
    def versions_root(self) -> str:
        return f"{self.root}/dimension"

    def versions(self) -> dict[int, str]:
        return snapshots.committed(self.spark, self.versions_root)

    def latest(self) -> int | None:
        v = self.versions()
        return max(v) if v else None

    def _matchable(self):
        return scd.is_current(self.spec) & F.col(self.spec.key).isNotNull()

    def _part(self, folder: str, part: str) -> str | None:
        path = f"{folder}/{PART}={part}"
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return path if fs.exists(p) else None

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(DIM_USER).parquet(*paths).select(*COLUMNS)

    def current(self, version: int | None = None, versions: dict[int, str] | None = None) -> DataFrame:
        """Matchable current rows (non-NULL key, open end) at ``version``."""
        versions = self.versions() if versions is None else versions
        version = max(versions) if version is None and versions else version
        if version is None:
            return self.base().where(self._matchable()).select(*COLUMNS)
        path = self._part(versions[version], "current")
        if path is None:
            return self.spark.createDataFrame([], DIM_USER)
        return self._read([path])

    def snapshot(self, version: int | None = None) -> DataFrame:
        """The whole dimension at ``version`` (the latest by default)."""
        versions = self.versions()
        version = max(versions) if version is None and versions else version
        history = self.base().where(~self._matchable()).select(*COLUMNS)
        if version is None:
            return history.unionByName(self.current(versions=versions))
        closed = [p for v, f in sorted(versions.items()) if v <= version for p in [self._part(f, "closed")] if p]
        parts = history.unionByName(self.current(version, versions))
        return parts.unionByName(self._read(closed)) if closed else parts

    def quarantine(self, version: int | None = None) -> DataFrame:
        """Staging rows set aside by the merge of ``version`` (the latest by default)."""
        versions = self.versions()
        version = max(versions) if version is None and versions else version
        path = self._part(versions[version], "quarantine") if version in versions else None
        if path is None:
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA).select(self.spec.key, *self.spec.attributes, "reason")
        rows = self.spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
        return rows.select(self.spec.key, *self.spec.attributes, "reason")

    def apply(self, staging: DataFrame, load_ts: dt.datetime, version: int, null_safe: bool = False) -> bool:
        """Merge one staging batch as ``version``; False if already committed.

        Versions must be applied in increasing order.
        """
        versions = self.versions()
        if version in versions:
            return False
        if versions and version < max(versions):
            raise ValueError(f"version {version} is older than the committed version {max(versions)}")
        res = scd.merge(
            self.current(versions=versions), staging, load_ts, spec=self.spec, null_safe=null_safe, batch=version
        )
        part = F.when(scd.is_current(self.spec), F.lit("current")).otherwise(F.lit("closed"))
        merged = res.dimension.select(*COLUMNS, F.lit(None).cast("string").alias("reason"), part.alias(PART))
        rejected = res.rejected.select(
            *[
                F.col(c) if c in res.rejected.columns else F.lit(None).cast(DIM_USER[c].dataType).alias(c)
                for c in COLUMNS
            ],
            "reason",
            F.lit("quarantine").alias(PART),
        )
        snapshots.publish(merged.unionByName(rejected), self.versions_root, version, partition_by=[PART])
        return True
