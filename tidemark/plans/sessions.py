"""Session and event jobs over the ``session_events`` table.

Every function takes ``(spark, root)``, where ``root`` is the folder holding
the input tables, and returns a DataFrame.  The run clock (``as_of``) and the
look-back are keyword arguments; the defaults are the clock of the shipped
event data set (events from 2026-08-01 to early November 2026).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tidemark.functions import temporal as tm
from tidemark.operators import activity, quality, scd
from tidemark.operators import sessions as ss
from tidemark.sources import sinks, snapshots, storage
from tidemark.sources.tables import SESSION_EVENTS, read_dim_user, read_session_events, table_path

AS_OF = "2026-10-24 12:00:00"
HISTORY_AS_OF = "2026-11-02 00:00:00"
DAYS = 10

ACTIONS = ("open", "close")
ACTION_MAX_LEN = 10


def _window_seq(spark: SparkSession, root: str, as_of, days: int, **split) -> DataFrame:
    ev = ss.in_trailing_days(ss.usable_events(read_session_events(spark, root)), as_of, days)
    return ss.sequenced(ev, **split)


def _window_pairs(spark: SparkSession, root: str, as_of, days: int, **split) -> DataFrame:
    return ss.pair_sessions(_window_seq(spark, root, as_of, days, previous=False, **split), as_of)


def daily_session_hours(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, **split) -> DataFrame:
    """Hours per user and day over the last ``days`` days, fractions of a second kept."""
    return ss.daily_session_hours(read_session_events(spark, root), as_of, days, **split)


def daily_session_hours_whole_seconds(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, **split) -> DataFrame:
    """As ``daily_session_hours``, each session first cut to whole seconds."""
    return ss.daily_session_hours(read_session_events(spark, root), as_of, days, precision="second", **split)


def daily_session_hours_closed_only(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, **split) -> DataFrame:
    """As ``daily_session_hours``, counting only sessions that a close ended."""
    return ss.daily_session_hours(read_session_events(spark, root), as_of, days, unclosed="skip", **split)


def session_hours_full_history(
    spark: SparkSession, root: str, as_of=HISTORY_AS_OF, out: str | None = None, **split
) -> DataFrame:
    """Hours per user and day over the whole history, written partitioned by
    ``session_date`` (a backfill of a daily activity table) and read back."""
    result = ss.daily_session_hours(read_session_events(spark, root), as_of, None, ordered=False, **split)
    out = out or storage.fresh_dir(spark, "session_hours_full_history")
    sinks.write_partitioned(sinks.rebalance(result, ["session_date"]), out, ["session_date"])
    return spark.read.schema("id_user bigint, total_hours double, session_date date").parquet(out).select(
        "id_user", "session_date", "total_hours"
    )


def session_hours_split_at_midnight(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, **split) -> DataFrame:
    """Hours per user and calendar day over the last ``days`` days, with each
    session's time given to the days it actually covers rather than all to
    the day it opened.  Pairing is the same as ``daily_session_hours``."""
    return ss.daily_hours_split(_window_pairs(spark, root, as_of, days, **split)).orderBy("id_user", "session_date")


def session_pairs(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, **split) -> DataFrame:
    """Sessions of the last ``days`` days with open and close times."""
    return ss.session_list(_window_pairs(spark, root, as_of, days, **split))


def unclosed_sessions(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, **split) -> DataFrame:
    """Opens of the last ``days`` days that no immediately following close ends."""
    return ss.unclosed_opens(_window_seq(spark, root, as_of, days, previous=False, **split))


def stray_close_events(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, **split) -> DataFrame:
    """Closes of the last ``days`` days whose previous event is not an open."""
    return ss.stray_closes(_window_seq(spark, root, as_of, days, **split))


def events_next_event(spark: SparkSession, root: str, **split) -> DataFrame:
    """Every usable event with the time and action of the user's next event."""
    ev = ss.usable_events(read_session_events(spark, root))
    return ss.next_event_columns(ss.sequenced(ev, previous=False, **split))


def top_users_by_hours(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, k: int = 10, **split) -> DataFrame:
    """The ``k`` users with the most session hours over the last ``days`` days."""
    return ss.top_users(_window_pairs(spark, root, as_of, days, **split), k)


def session_duration_percentiles(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, **split) -> DataFrame:
    """Approximate p50/p90/p99 of closed-session durations per day."""
    return ss.duration_percentiles(_window_pairs(spark, root, as_of, days, **split))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users and distinct events per calendar day."""
    return activity.daily_active_users(ss.usable_events(read_session_events(spark, root)))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct active users per day (HyperLogLog++)."""
    return activity.approx_daily_active_users(ss.usable_events(read_session_events(spark, root)))


def late_events_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per event day, how many events arrived after the day had ended."""
    return activity.late_events_by_day(ss.usable_events(read_session_events(spark, root)))


# ---------------------------------------------------------------- event checks


def event_rules():
    """The event table's constraints as ``(reason, violated)`` pairs."""
    return [
        ("id_user_null", F.col("id_user").isNull()),
        ("date_action_null", F.col("date_action").isNull()),
        ("action_domain", quality.domain_violation("action", ACTIONS, ACTION_MAX_LEN)),
    ]


def _any_rule_broken():
    bad = F.lit(False)
    for _, cond in event_rules():
        bad = bad | cond
    return bad


def events_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Events missing a required user or time: ``id, column``."""
    ev = read_session_events(spark, root)
    return quality.check_not_null(ev, "id", ["id_user", "date_action"]).distinct()


def events_check_domain(spark: SparkSession, root: str) -> DataFrame:
    """Events whose action is outside ``open``/``close`` (NULL allowed)."""
    ev = read_session_events(spark, root)
    return quality.check_domain(ev, "id", "action", ACTIONS, ACTION_MAX_LEN).dropDuplicates(["id"])


def events_check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Event ids that are NULL or occur in more than one row."""
    return quality.check_primary_key(read_session_events(spark, root), ["id"])


def events_deduplicate(spark: SparkSession, root: str) -> DataFrame:
    """One row per event id; repeated deliveries dropped, dirty values kept."""
    return quality.deduplicate(read_session_events(spark, root), "id")


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows that break a constraint, one per id and reason, with their values.

    Only the broken rows are deduplicated, so the shuffle carries the small
    quarantine, not the table.
    """
    keep = ["id_user", "action", "date_action", "received_at"]
    bad = raw.where(_any_rule_broken())
    return quality.reasons(bad, event_rules(), "id", keep=keep).dropDuplicates(["id", "reason"])


def events_validate_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every event that breaks a constraint, one row per id and reason.

    The rows are written to their own quarantine folder (partitioned by
    reason), apart from any clean rows, and read back.
    """
    out = out or storage.fresh_dir(spark, "events_quarantine")
    rows = quarantine_rows(read_session_events(spark, root))
    sinks.write_partitioned(sinks.rebalance(rows, ["reason"]), out, ["reason"])
    # a declared schema: without a bad row there is no file to infer it from
    return spark.read.schema(rows.schema).parquet(out).select("id", "reason", "action")


def ingest_events(raw: DataFrame, out: str, buckets: int = 1) -> tuple[str, str]:
    """Validate, deduplicate and write session events.

    Writes ``out/clean`` (good rows, one per id, plus ``event_date``,
    partitioned by ``event_date``) and ``out/quarantine`` (bad rows with their
    reasons, partitioned by reason).  Both are written with overwrite, so a
    rerun into the same folder replaces its output instead of adding to it.

    The clean rows are shuffled once, on ``(event_date, bucket of id)``:
    copies of an event share both, so deduplication runs inside that shuffle,
    and each date is written as ``buckets`` files.  Pick ``buckets`` from the
    input size (``tidemark.sources.sinks.buckets_for``) so that files stay
    near the target size.
    """
    bad = _any_rule_broken()
    clean_path, quarantine_path = f"{out}/clean", f"{out}/quarantine"

    good = raw.where(~bad).withColumn("event_date", F.to_date("date_action"))
    good = sinks.spread(good, ["event_date"], ["id"], buckets)
    good = good.dropDuplicates(["event_date", sinks.BUCKET, "id"])
    sinks.write_partitioned(good, clean_path, ["event_date"])

    sinks.write_partitioned(sinks.rebalance(quarantine_rows(raw), ["reason"]), quarantine_path, ["reason"])
    return clean_path, quarantine_path


CLEAN_SCHEMA = StructType([*SESSION_EVENTS.fields, StructField("event_date", DateType())])
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()


def events_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load, validate, deduplicate and write clean events; return the clean table.

    Files per date come from the input size over the days it spans (one
    small aggregate over the time column).
    """
    out = out or storage.fresh_dir(spark, "events_ingest")
    raw = read_session_events(spark, root)
    lo, hi = raw.agg(F.min("date_action"), F.max("date_action")).first()
    days = (hi.date() - lo.date()).days + 1 if lo and hi else 1
    buckets = sinks.buckets_for(sinks.path_bytes(spark, table_path(root, "session_events")), days)
    clean, _ = ingest_events(raw, out, buckets)
    return spark.read.schema(CLEAN_SCHEMA).parquet(clean).select(*CLEAN_COLUMNS)


# ------------------------------------------------------------- with the dimension

PROFILE = ["name", "country", "city"]


def user_hours_with_profile(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, **split) -> DataFrame:
    """Per user: hours and sessions of the last ``days`` days with the user's
    current name, country and city (NULL unless exactly one current row)."""
    totals = ss.user_totals(_window_pairs(spark, root, as_of, days, **split))
    profile = scd.single_current_profile(read_dim_user(spark, root), PROFILE)
    keyed = totals.withColumn("user_bk", F.col("id_user").cast("string"))
    return keyed.join(profile, "user_bk", "left").select("id_user", "total_hours", "n_sessions", *PROFILE)


def session_hours_by_location(spark: SparkSession, root: str, as_of=AS_OF, days: int = DAYS, **split) -> DataFrame:
    """Hours per day by the country and city each user had when the session opened."""
    pairs = _window_pairs(spark, root, as_of, days, **split).select(
        "id", "id_user", "open_time", "session_date", "duration_micros"
    )
    located = scd.point_in_time(
        pairs, F.col("id_user").cast("string"), "open_time", read_dim_user(spark, root), ["country", "city"]
    )
    return located.groupBy("session_date", "country", "city").agg(
        tm.micros_to_hours(F.sum("duration_micros")).alias("total_hours"),
        F.countDistinct("id_user").alias("n_users"),
    )


def user_retention_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen in a week, how many are active in each following week."""
    return activity.retention_by_week(ss.usable_events(read_session_events(spark, root)))


def peak_concurrent_users(spark: SparkSession, root: str, **split) -> DataFrame:
    """Per day the most users in a closed session at one moment, and when first."""
    events = ss.usable_events(read_session_events(spark, root))
    pairs = ss.pair_sessions(ss.sequenced(events, previous=False, **split), HISTORY_AS_OF)
    return activity.peak_concurrency(pairs.where("closed"))


def session_facts_load(spark: SparkSession, root: str, as_of=HISTORY_AS_OF, out: str | None = None, **split) -> DataFrame:
    """Load the fact table of all sessions, each with the user version valid when it opened; returns the facts.

    Users without such a version get an inferred member. Both tables are committed as
    one numbered version under ``out``, first ``dimension``, then ``facts``, partitioned
    by the date of opening; a rerun commits the next version and adds nothing twice.
    """
    out = out or storage.fresh_dir(spark, "session_facts_load")
    events = ss.usable_events(read_session_events(spark, root))
    pairs = ss.pair_sessions(ss.sequenced(events, previous=False, **split), as_of)
    users = read_dim_user(spark, root)
    facts = scd.version_keys(pairs, F.col("id_user").cast("string"), "open_time", users).select(
        F.col("id").alias("session_id"), "user_sk", "open_time", "close_time", "closed",
        tm.micros_to_hours("duration_micros").alias("hours"), F.col("session_date").alias("open_date"),
    )
    version = snapshots.following(spark, f"{out}/facts")
    staged = spark.read.schema(facts.schema).parquet(snapshots.publish(facts, f"{out}/staged", version))
    snapshots.publish(scd.with_inferred(users, staged), f"{out}/dimension", version)
    path = snapshots.publish(sinks.rebalance(staged, ["open_date"]), f"{out}/facts", version, ["open_date"])
    return spark.read.schema(facts.schema).parquet(path).drop("open_date")
