"""Rate ingest driven by fetch answers arriving on a stream.

A run stops at its first 2xx answer, so a 2xx attempt is the run's final
answer as soon as it arrives.  Each micro-batch validates its 2xx answers,
keeps the highest run per day and base, and overwrites that day's lake
partition unless a higher run was applied before.  The applied runs are kept
as a small versioned table (``applied/v=<epoch>``); an epoch whose entry is
committed is skipped on replay, and rewriting a partition with the same run
gives the same files, so a restart neither loses nor re-applies answers.

Each epoch also records the highest attempt it saw of every run, with the reason
if it gives no rates (``attempts/v=<epoch>``). A run is rejected when its highest
attempt so far is, however many attempts it took; ``rejected`` lists those runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import rates_json as rj
from tidemark.operators import rates as R
from tidemark.sources import lake, snapshots

APPLIED_SCHEMA = "logical_date date, base_currency string, run_no int"
ATTEMPTS_SCHEMA = "logical_date date, base_currency string, run_no int, attempt int, reason string"


class RateStream:
    def __init__(self, spark: SparkSession, root: str, lake_path: str):
        self.spark = spark
        self.root = root
        self.lake_path = lake_path

    def applied(self) -> DataFrame:
        paths = list(snapshots.committed(self.spark, f"{self.root}/applied").values())
        if not paths:
            return self.spark.createDataFrame([], APPLIED_SCHEMA)
        return self.spark.read.schema(APPLIED_SCHEMA).parquet(*paths)

    def rejected(self) -> DataFrame:
        """Runs that give no rates so far, with the reason."""
        paths = list(snapshots.committed(self.spark, f"{self.root}/attempts").values())
        if not paths:
            return self.spark.createDataFrame([], ATTEMPTS_SCHEMA).drop("attempt")
        attempts = self.spark.read.schema(ATTEMPTS_SCHEMA).parquet(*paths)
        last = attempts.groupBy(*R.RUN).agg(F.max_by(F.struct("reason"), "attempt").alias("last"))
        return last.select(*R.RUN, "last.reason").where("reason is not null")

    def on_micro_batch(self, rows: DataFrame, epoch: int) -> None:
        if epoch in snapshots.committed(self.spark, f"{self.root}/applied"):
            return
        answer = F.struct("attempt", "response_id", F.col("status").alias("final_status"), "fetched_at", "body")
        answers = rows.groupBy(*R.RUN).agg(F.max_by(answer, "attempt").alias("a")).select(*R.RUN, "a.*")
        judged = answers.withColumn("reason", rj.rejection(F.col("final_status"), F.col("body")))
        snapshots.publish(judged.select(*R.RUN, "attempt", "reason"), f"{self.root}/attempts", epoch)

        latest = R.latest_per_request(R.accepted_runs(judged))
        best = self.applied().groupBy(*R.REQUEST).agg(F.max("run_no").alias("_applied"))
        newer = latest.join(best, R.REQUEST, "left").where(
            F.col("_applied").isNull() | (F.col("run_no") >= F.col("_applied"))
        ).drop("_applied").persist()
        rows_out = newer.select(
            "base_currency",
            F.col("logical_date").alias("date"),
            "rate_date",
            F.explode("rates").alias("currency_code", "rate"),
        )
        lake.write(rows_out, self.lake_path)
        snapshots.publish(newer.select(*R.RUN), f"{self.root}/applied", epoch)
        newer.unpersist()
