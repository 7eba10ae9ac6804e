"""Writers shared by the jobs.

A partitioned write should produce a few files per partition value of a
sensible size, at any scale.  Two ways are offered:

* ``rebalance``: a shuffle on the partition columns whose task sizes adaptive
  execution chooses (small values merged, a large value split).  For outputs
  that need no other shuffle.
* ``spread``: a shuffle on the partition columns plus a hash bucket of other
  columns, with the number of buckets derived from the input size
  (``buckets_for``).  When the same shuffle also serves an aggregation keyed
  by those columns (deduplication), the output is clustered for the writer
  without a second shuffle, and each partition value gets ``buckets`` files.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
TARGET_FILE_BYTES = 512 * 1024 * 1024


def path_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or a folder)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength())


def buckets_for(total_bytes: int, partitions: int, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Files per partition value so that each is about ``target_bytes``."""
    return max(1, math.ceil(total_bytes / max(1, partitions) / target_bytes))


def spread(df: DataFrame, partition_cols: Sequence[str], by: Sequence[str], buckets: int) -> DataFrame:
    """Hash-partition on the partition columns plus ``buckets`` buckets of ``by``;
    adds ``_bucket`` (dropped by ``write_partitioned``)."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in by]), F.lit(buckets))
    return df.withColumn(BUCKET, bucket).repartition(*[F.col(c) for c in partition_cols], F.col(BUCKET))


def rebalance(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by the partition columns, with sizes left to adaptive execution."""
    return df.hint("rebalance", *partition_cols)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    *,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write Parquet partitioned by ``partition_cols`` (snappy).

    ``dynamic=True`` replaces only the partitions present in ``df`` and keeps
    every other partition under ``path``.
    """
    w = (df.drop(BUCKET) if BUCKET in df.columns else df).write.mode(mode).option("compression", "snappy")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy(*partition_cols).parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)
