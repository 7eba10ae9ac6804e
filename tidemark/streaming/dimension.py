"""Staging batches applied to the dimension as they arrive on a stream.

The rows of a staging batch may come in several micro-batches, so arriving rows
are kept first. A batch is whole once rows of a later batch have come, or when
``finish`` says that the input has ended; it is then merged at its own load time
and committed as the dimension version of that batch. Batches are merged in
ascending ``batch_id``. Rows that come for a batch already merged raise an error:
they cannot be merged in order any more, and must not be lost in silence.

A micro-batch that is replayed after a restart finds its rows kept and its
batches committed, so nothing is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import snapshots
from tidemark.sources.dimension_store import DimensionStore
from tidemark.sources.tables import STG_USER


class DimensionStream:
    """Merge state under ``root``: one committed dimension version per batch,
    set-aside staging rows included (``tidemark.sources.dimension_store``)."""

    def __init__(self, spark: SparkSession, root: str, initial: Callable[[], DataFrame], null_safe: bool = False):
        self.spark = spark
        self.root = root
        self.store = DimensionStore(spark, root, initial)
        self.null_safe = null_safe

    def current(self) -> DataFrame:
        """The whole dimension as of the last applied batch."""
        return self.store.snapshot()

    def apply_batch(self, staging: DataFrame, batch_id: int, load_ts) -> bool:
        """Merge one whole staging batch; False when it was already applied."""
        latest = self.store.latest()
        if latest is not None and batch_id <= latest:
            return False
        return self.store.apply(staging, load_ts, batch_id, self.null_safe)

    def _waiting(self) -> DataFrame | None:
        """Kept rows of batches that are not merged yet."""
        folders = [*snapshots.committed(self.spark, f"{self.root}/staging").values()]
        if not folders:
            return None
        rows, latest = self.spark.read.schema(STG_USER).parquet(*folders), self.store.latest()
        return rows if latest is None else rows.where(F.col("batch_id") > latest)

    def _merge_waiting(self, last_too: bool) -> None:
        rows = self._waiting()
        if rows is None:
            return
        # one row per staging batch that waits
        batches = rows.groupBy("batch_id").agg(F.min("batch_ts").alias("L")).orderBy("batch_id").collect()
        for b in batches if last_too else batches[:-1]:
            self.apply_batch(rows.where(F.col("batch_id") == b["batch_id"]), b["batch_id"], b["L"])

    def on_micro_batch(self, rows: DataFrame, epoch: int) -> None:
        if epoch not in snapshots.committed(self.spark, f"{self.root}/staging"):
            latest = self.store.latest()
            if latest is not None:
                late = [r["batch_id"] for r in rows.where(F.col("batch_id") <= latest).select("batch_id").distinct().collect()]
                if late:
                    raise ValueError(f"rows arrived for staging batches {sorted(late)}, but batch {latest} is merged")
            snapshots.publish(rows.select(*STG_USER.fieldNames()), f"{self.root}/staging", epoch)
        self._merge_waiting(last_too=False)

    def finish(self) -> None:
        """Merge what waits: the last batch is whole, as the input has ended."""
        self._merge_waiting(last_too=True)
