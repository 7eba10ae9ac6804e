"""Versioned snapshots published atomically.

A table that is rewritten as a whole (the dimension after each merge) is
written to a new folder per version, ``<root>/v=<version>.<run id>``.  Spark
writes ``_SUCCESS`` into a folder only when the job has committed every task's
output, so readers take the highest version whose folder holds ``_SUCCESS``:
they see the old snapshot or the new one, never a partial one.  A failed
attempt leaves a folder without ``_SUCCESS`` that readers skip; nothing is
overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_SUCCESS"


def file_system(spark: SparkSession, path: str):
    """The JVM, a path in it and the file system that holds the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = file_system(spark, path)
    return fs.exists(p)


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Committed versions under ``root``: ``{version: folder}`` (first commit wins)."""
    jvm, p, fs = file_system(spark, root)
    if not fs.exists(p):
        return {}
    found: dict[int, str] = {}
    for st in sorted(fs.listStatus(p), key=lambda s: s.getModificationTime()):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("v=")):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER)):
            continue
        version = int(name[2:].split(".", 1)[0])
        found.setdefault(version, st.getPath().toString())
    return found


def following(spark: SparkSession, root: str) -> int:
    """The version number after the highest committed one; 0 for the first."""
    return max(committed(spark, root), default=-1) + 1


def latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The highest committed ``(version, folder)``, or ``None``."""
    c = committed(spark, root)
    if not c:
        return None
    v = max(c)
    return v, c[v]


def read_all(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of every committed version; none if there is no version yet."""
    folders = list(committed(spark, root).values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def publish(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as snapshot ``version`` under ``root``; return its folder."""
    path = f"{root}/v={version:09d}.{uuid.uuid4().hex[:12]}"
    w = df.write.option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
