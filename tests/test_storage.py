"""The work folder comes from the session's checkpoint setting; every run
gets a new folder under it."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.sources import lake, storage


def test_work_root_follows_the_checkpoint_setting(spark):
    root = storage.work_root(spark)
    assert "checkpoints" in root  # the tests point spark.checkpoint.dir there


def test_fresh_dirs_are_new_each_time(spark):
    a, b = storage.fresh_dir(spark, "job"), storage.fresh_dir(spark, "job")
    assert a != b
    assert a.startswith(storage.work_root(spark)) and b.startswith(storage.work_root(spark))


def _rates(spark, rate):
    days = F.explode(F.sequence(F.lit("2026-05-01").cast("date"), F.lit("2026-05-12").cast("date"))).alias("date")
    rows = spark.range(6).select(F.format_string("B%02d", "id").alias("base_currency"), days)
    return rows.select("*", F.lit("EUR").alias("currency_code"), F.col("date").alias("rate_date"), F.lit(rate).alias("rate"))


def test_a_lake_partition_is_one_file_alone(spark, scratch_dir):
    path = f"{scratch_dir}/lake"
    _rates(spark, 1.0).write.partitionBy(*lake.PARTITIONS).parquet(path)  # with checksum files
    lake.write(_rates(spark, 2.0), path)
    assert [len(files) for _, folders, files in os.walk(path) if not folders] == [1] * 72
    assert sorted(tuple(r) for r in lake.read(spark, path).collect()) == sorted(tuple(r) for r in _rates(spark, 2.0).select(*lake.COLUMNS).collect())


def test_few_tasks_share_the_folder_of_a_base(spark, scratch_dir):
    path = f"{scratch_dir}/lake"
    lake.write(_rates(spark, 1.0), path, writers=4)
    tasks = {(folder.split("base_currency=")[1][:3], files[0][:10]) for folder, _, files in os.walk(path) if files}
    assert len({base for base, _ in tasks}) == 6 and 4 <= len(tasks) <= 6 + 4 - 1
