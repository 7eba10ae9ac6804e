"""Replay a table as a stream, in arrival order.

To feed a streaming job from a table (a backfill, or a rehearsal of a live feed),
its rows are landed in slices of an arrival column: one range-partitioned write
commits all of them at once, with as many files as the write has tasks. Then each
slice is announced by a small file that names its folder, oldest slice first. The
stream reads the announcements, one a micro-batch, so that a slice always comes as
a whole and reading starts while nothing else is listed.

A landing that stopped goes on where it was: rows that were not committed are
landed again, slices that were not announced are announced. Landing a table again
adds only the rows that it has gained since.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import snapshots

SLICE = "slice"


def _ready(folder: str) -> str:
    return f"{folder}/ready"


def land(df: DataFrame, folder: str, order_col: str, slices: int | None = None, key: str | None = None) -> None:
    """Land and announce the rows of ``df`` that ``folder`` does not hold yet.

    They are cut into ``slices`` ranges of ``order_col`` (NULLs come first), or, without a
    number, into one slice per value of it, an integer. ``key`` names a column whose
    equal values mark copies of a row; only it is read to find what is new. Without
    one, whole rows are compared.
    """
    spark, root = df.sparkSession, f"{folder}/rows"
    held = list(snapshots.committed(spark, root).values())
    if held:
        old = spark.read.schema(df.schema).parquet(*held)
        df = df.join(old.select(key), key, "left_anti").select(*df.columns) if key else df.exceptAll(old.select(*df.columns))
    if slices:
        each = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // slices)
        ranged = df.repartitionByRange(each * slices, order_col)
        sliced = ranged.withColumn(SLICE, F.floor(F.spark_partition_id() / each).cast("int"))
    else:
        sliced = df.withColumn(SLICE, F.col(order_col).cast("int"))
    snapshots.publish(sliced, root, snapshots.following(spark, root), [SLICE])
    announce(spark, folder)


def announce(spark: SparkSession, folder: str) -> None:
    """Name every landed slice to the stream, once, in order."""
    for version, path in sorted(snapshots.committed(spark, f"{folder}/rows").items()):
        jvm, landed, fs = snapshots.file_system(spark, path)
        numbers = [s.getPath().getName().partition("=")[2] for s in fs.listStatus(landed) if s.isDirectory()]
        for number in sorted(map(int, numbers)):
            place = jvm.org.apache.hadoop.fs.Path(f"{_ready(folder)}/{version:09d}-{number:09d}")
            if not fs.exists(place):
                draft = jvm.org.apache.hadoop.fs.Path(f"{folder}/drafts/{uuid.uuid4().hex}")
                out = fs.create(draft, False)
                out.write(f"{path}/{SLICE}={number}".encode())
                out.close()
                fs.mkdirs(place.getParent())
                fs.rename(draft, place)
                time.sleep(0.01)  # the stream takes files in the order of their times


def follow(
    spark: SparkSession, folder: str, schema: T.StructType, take: Callable[[DataFrame, int], object], checkpoint: str
) -> None:
    """Hand every announced slice to ``take(rows, epoch)``, up to the last one there is."""
    snapshots.file_system(spark, folder)[2].mkdirs(snapshots.file_system(spark, _ready(folder))[1])

    def on_micro_batch(said: DataFrame, epoch: int) -> None:
        paths = [r["value"] for r in said.collect()]  # one slice
        take(spark.read.schema(schema).parquet(*paths), epoch)

    stream = spark.readStream.option("maxFilesPerTrigger", 1).text(_ready(folder))
    writer = stream.writeStream.foreachBatch(on_micro_batch).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
