"""Daily activity counts over the event log.

Each count is built from partial aggregations whose shuffle keys include the
event id or the user, never the day alone, so a busy day or a shared account
does not land in one reducer with all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.quality import deduplicate


def with_event_date(events: DataFrame, ts: str = "date_action") -> DataFrame:
    return events.withColumn("event_date", F.to_date(ts))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and distinct event ids per calendar day.

    First the distinct ids per (day, user), then one row per (day, user) is
    counted per day.  Each id belongs to one user, so the per-user distinct
    counts add up to the day's distinct ids.
    """
    per_user = with_event_date(events).groupBy("event_date", "id_user").agg(
        F.countDistinct("id").alias("_ids")
    )
    return per_user.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("_ids").cast("bigint").alias("n_events")
    )


def approx_daily_active_users(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimate of distinct users per day from HyperLogLog sketches.

    A sketch has ``2 ** lg_k`` registers (a few kilobytes) and stays exact while
    few users were seen; with the default, large days are off by about 1%.
    Copies of an event share the user, so no deduplication is needed, and the
    sketches merge map-side.
    """
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("id_user", lg_k))
    return with_event_date(events).groupBy("event_date").agg(
        F.coalesce(sketch, F.lit(0)).cast("bigint").alias("active_users_approx")
    )


def late_events_by_day(events: DataFrame) -> DataFrame:
    """Per event day: distinct ids, ids received after the day ended, latest arrival."""
    ev = with_event_date(deduplicate(events, "id"))
    late = F.col("received_at") >= F.date_add("event_date", 1).cast("timestamp_ntz")
    return ev.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("n_late"),
        F.max("received_at").alias("last_received_at"),
    )


def retention_by_week(events: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many are active in it and after.

    Users are reduced to one row per active week before anything is counted."""
    weeks = events.select("id_user", F.trunc(F.to_date("date_action"), "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("id_user"))
    counts = weeks.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    cohort = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users")))
    return counts.withColumn("cohort_users", cohort.over(Window.partitionBy("cohort_week"))).select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Per day the most sessions open at one instant, and the first such instant.

    ``sessions`` has ``open_time, close_time``, at most one open at a time per
    user; the close is not part of it. Openings and closings are netted per
    instant, summed up per minute, and followed within each minute from what the
    minutes before left open, so no task orders a whole day.
    """
    last = F.to_date(F.col("close_time") - F.expr("INTERVAL 1 MICROSECOND"))
    day = F.explode(F.sequence(F.to_date("open_time"), last, F.expr("INTERVAL 1 DAY")))
    parts = sessions.where("close_time > open_time").select("open_time", "close_time", day.alias("session_date"))
    begin = F.greatest("open_time", F.col("session_date").cast("timestamp_ntz"))
    steps = F.array(F.struct(begin.alias("at"), F.lit(1).alias("n")), F.struct(F.col("close_time").alias("at"), F.lit(-1).alias("n")))
    changes = (
        parts.select("session_date", F.explode(steps).alias("s"))
        .where(F.to_date("s.at") == F.col("session_date"))
        .groupBy("session_date", F.col("s.at").alias("at"))
        .agg(F.sum("s.n").alias("n"))
        .withColumn("minute", F.hour("at") * 60 + F.minute("at"))
    )
    earlier = Window.partitionBy("session_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = changes.groupBy("session_date", "minute").agg(F.sum("n").alias("n"))
    before = minutes.select("session_date", "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("n").over(Window.partitionBy("session_date", "minute").orderBy("at"))
    open_now = changes.withColumn("so_far", so_far).join(before, ["session_date", "minute"])
    open_now = open_now.select("session_date", "at", (F.col("so_far") + F.col("before")).alias("users"))
    peak = F.max(F.struct("users", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("early"), "at"))
    return open_now.groupBy("session_date").agg(peak.alias("p")).select(
        "session_date", F.col("p.users").alias("peak_users"), F.col("p.at").alias("peak_at")
    )
