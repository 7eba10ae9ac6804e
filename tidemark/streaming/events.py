"""Streaming ingest of session events.

Rows are validated as they arrive. Good rows whose id the clean table does not
hold yet are appended to it, however late they come; bad rows go to a quarantine
with one row per broken rule. Both tables are made of one committed folder per
micro-batch, and a micro-batch that is replayed after a restart finds its folder
and writes nothing, so no row is lost or repeated.

Copies of an event share its date, so a micro-batch only looks at the partitions
of the dates it brings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidemark.operators import quality
from tidemark.sources import snapshots
from tidemark.sources.tables import SESSION_EVENTS

CLEAN = StructType([*SESSION_EVENTS.fields, StructField("event_date", DateType())])
QUARANTINE = StructType([*SESSION_EVENTS.fields, StructField("reason", StringType())])


def rules():
    return [
        ("id_user_null", F.col("id_user").isNull()),
        ("date_action_null", F.col("date_action").isNull()),
        ("action_domain", quality.domain_violation("action", ("open", "close"), 10)),
    ]


class EventStream:
    """The clean table and the quarantine under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.clean_root, self.quarantine_root = f"{root}/clean", f"{root}/quarantine"

    def _table(self, root: str, schema: StructType) -> DataFrame:
        folders = [*snapshots.committed(self.spark, root).values()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", root).parquet(*folders)
        return rows.select(*schema.fieldNames())

    def clean(self) -> DataFrame:
        return self._table(self.clean_root, CLEAN)

    def quarantine(self) -> DataFrame:
        return self._table(self.quarantine_root, QUARANTINE)

    def on_micro_batch(self, rows: DataFrame, epoch: int) -> None:
        bad = F.lit(False)
        for _, broken in rules():
            bad = bad | broken
        if epoch not in snapshots.committed(self.spark, self.clean_root):
            good = rows.where(~bad).withColumn("event_date", F.to_date("date_action")).dropDuplicates(["event_date", "id"])
            dates = [r["event_date"] for r in good.select("event_date").distinct().collect()]  # one per day
            held = self.clean().where(F.col("event_date").isin(dates)).select("event_date", "id")
            fresh = good.join(held, ["event_date", "id"], "left_anti").select(*CLEAN.fieldNames())
            snapshots.publish(fresh, self.clean_root, epoch, ["event_date"])
        if epoch not in snapshots.committed(self.spark, self.quarantine_root):
            keep = [c for c in SESSION_EVENTS.fieldNames() if c != "id"]
            broken = quality.reasons(rows.where(bad), rules(), "id", keep=keep).dropDuplicates(["id", "reason"])
            fresh = broken.join(self.quarantine().select("id", "reason"), ["id", "reason"], "left_anti")
            snapshots.publish(fresh.select(*QUARANTINE.fieldNames()), self.quarantine_root, epoch, ["reason"])
