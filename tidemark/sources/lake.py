"""The rate lake: Parquet partitioned by ``base_currency`` and ``date``.

``date`` is the logical date of the run that wrote the partition; the
payload's own date lives in the files as ``rate_date``.  The two never share a
name, so reading the partition column cannot shadow a file column.

Writes use dynamic partition overwrite: a run replaces exactly the partitions
it produces rows for and leaves every other partition as it was.  Before the
write, rows are dealt to tasks by ranges of the partition columns, so each
partition is written by one task as one file, and the folder of a base is made by
one task or two instead of all.  The shuffle has an explicit width (the
session's shuffle partitions by default): left to adaptive coalescing, the
small rows of many partitions would be packed into one task that writes every
file in turn.

A lake has one small file per base and day, so its cost is that of making files.
On local and mounted disks Hadoop would put a checksum file beside each and start a
process for the mode of either one; the lake is written without, as Parquet
keeps checksums of its own pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources import snapshots

PARTITIONS = ["base_currency", "date"]
FILE_COLUMNS = ["currency_code", "rate_date", "rate"]
COLUMNS = ["base_currency", "date", "currency_code", "rate_date", "rate"]

#: Local and mounted disks are written to directly; other file systems are not concerned.
PLAIN_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

SCHEMA = T.StructType(
    [
        T.StructField("currency_code", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)


def partition_path(root: str, base: str, day) -> str:
    """Folder of one partition, as the writer lays it out."""
    return f"{root}/base_currency={base}/date={day:%Y-%m-%d}"


def write(rows: DataFrame, path: str, writers: int | None = None) -> None:
    """Replace the partitions present in ``rows``; keep all others."""
    if not path:
        raise ValueError("the lake path is not set")
    n = writers or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        rows.select(*COLUMNS)
        .repartitionByRange(n, *PARTITIONS)
        .write.mode("overwrite")
        .options(**PLAIN_FILES)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*PARTITIONS)
        .parquet(path)
    )


def read(spark: SparkSession, path: str) -> DataFrame:
    """The whole lake with logical and payload dates kept apart.

    Filters on ``base_currency`` or ``date`` prune partition folders. A lake that
    nothing was written to yet is empty.
    """
    if not snapshots.exists(spark, path):
        return spark.createDataFrame([], SCHEMA).select(*COLUMNS)
    return spark.read.schema(SCHEMA).option("basePath", path).parquet(path).select(*COLUMNS)


def overlaid(stored: DataFrame, new: DataFrame) -> DataFrame:
    """``stored`` with the partitions of ``new`` in place of its own."""
    replaced = new.select(*PARTITIONS).distinct()
    return stored.select(*COLUMNS).join(replaced, PARTITIONS, "left_anti").select(*COLUMNS).unionByName(new)
