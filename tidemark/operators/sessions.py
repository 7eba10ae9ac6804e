"""Sessions from ``open``/``close`` events.

An event whose action is exactly ``open`` opens a session.  The session ends
at the user's very next event if that event is exactly ``close``; otherwise it
is *unclosed* and runs to the run's clock ``as_of`` (even when ``as_of`` is
earlier, which gives a negative duration).  The whole duration belongs to the
date of the open: there is no split at midnight.  Stray closes, NULL and other
actions add nothing, but they do break pairing.

Events are ordered per user by ``(date_action, id)``; equal timestamps are
ordered by the event id.  Repeated deliveries (same ``id``) count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import temporal as tm
from tidemark.operators.sequence import NEXT, PREV, with_neighbors

OPEN = "open"
CLOSE = "close"

USER = "id_user"
TS = "date_action"
ID = "id"
ACTION = "action"


def usable_events(events: DataFrame) -> DataFrame:
    """Events that can take part in a session: user and time are both known."""
    return events.where(F.col(USER).isNotNull() & F.col(TS).isNotNull())


def in_trailing_days(events: DataFrame, as_of: str | dt.datetime, days: int = 10) -> DataFrame:
    """Events dated within the ``days`` calendar days ending with ``as_of``'s day.

    The filter runs *before* any pairing: a session opened before the window
    disappears, and one closed after it counts as unclosed.
    """
    lo, hi = tm.trailing_days(as_of, days)
    return events.where(tm.in_range(TS, lo, hi))


def sequenced(events: DataFrame, **split) -> DataFrame:
    """Deduplicated events with ``next_event``/``prev_event`` per user."""
    cols = [ID, USER, ACTION, TS] + [c for c in events.columns if c not in (ID, USER, ACTION, TS)]
    return with_neighbors(events.select(*cols), USER, TS, ID, carry=[ACTION], **split)


def _is(col: Column, value: str) -> Column:
    """Exact comparison, NULL-safe: case and blanks matter, NULL is never a match."""
    return F.coalesce(col == F.lit(value), F.lit(False))


def pair_sessions(seq: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One row per opening event.

    Columns: ``id, id_user, open_time, close_time, closed, session_date,
    duration_micros``.
    """
    closed = _is(F.col(NEXT).getField(ACTION), CLOSE)
    close_time = F.when(closed, F.col(NEXT).getField(TS)).otherwise(tm.ntz(as_of))
    return (
        seq.where(_is(F.col(ACTION), OPEN))
        .select(
            F.col(ID),
            F.col(USER),
            F.col(TS).alias("open_time"),
            close_time.alias("close_time"),
            closed.alias("closed"),
        )
        .withColumn("session_date", F.to_date("open_time"))
        .withColumn("duration_micros", tm.elapsed_micros("open_time", "close_time"))
    )


def duration_column(precision: str) -> Column:
    if precision == "micro":
        return F.col("duration_micros")
    if precision == "second":
        return tm.truncate_to_seconds("duration_micros")
    raise ValueError(f"precision must be 'micro' or 'second', not {precision!r}")


def daily_totals(pairs: DataFrame, precision: str = "micro", unclosed: str = "now") -> DataFrame:
    """Hours per user and opening date: ``id_user, session_date, total_hours``.

    Durations are summed as integer microseconds (exact) and divided into hours
    once.  ``precision="second"`` first cuts each session to whole seconds,
    toward zero.  ``unclosed="skip"`` leaves out sessions that no close ended.
    """
    if unclosed not in ("now", "skip"):
        raise ValueError(f"unclosed must be 'now' or 'skip', not {unclosed!r}")
    if unclosed == "skip":
        pairs = pairs.where(F.col("closed"))
    return (
        pairs.groupBy(USER, "session_date")
        .agg(F.sum(duration_column(precision)).alias("_micros"))
        .select(USER, "session_date", tm.micros_to_hours("_micros").alias("total_hours"))
    )


def daily_session_hours(
    events: DataFrame,
    as_of: str | dt.datetime,
    days: int | None = 10,
    precision: str = "micro",
    unclosed: str = "now",
    ordered: bool = True,
    **split,
) -> DataFrame:
    """Hours each user spent in sessions per day, ordered by user and date.

    ``days=None`` uses the whole history (for backfilling a daily table).
    ``ordered=False`` skips the final global sort, for results that are
    written partitioned rather than read in order.
    """
    ev = usable_events(events)
    if days is not None:
        ev = in_trailing_days(ev, as_of, days)
    pairs = pair_sessions(sequenced(ev, previous=False, **split), as_of)
    totals = daily_totals(pairs, precision, unclosed)
    return totals.orderBy(USER, "session_date") if ordered else totals


def session_list(pairs: DataFrame) -> DataFrame:
    """Sessions before aggregation, with the duration in seconds."""
    return pairs.select(
        ID,
        USER,
        "open_time",
        "close_time",
        "closed",
        "session_date",
        (F.col("duration_micros").cast("double") / F.lit(1e6)).alias("duration_seconds"),
    )


def unclosed_opens(seq: DataFrame) -> DataFrame:
    """Opens that the next event does not close, with what came next."""
    nxt = F.col(NEXT)
    return seq.where(_is(F.col(ACTION), OPEN) & ~_is(nxt.getField(ACTION), CLOSE)).select(
        ID,
        USER,
        F.col(TS).alias("open_time"),
        nxt.getField(ACTION).alias("next_action_type"),
        nxt.isNotNull().alias("has_next"),
    )


def stray_closes(seq: DataFrame) -> DataFrame:
    """Closes that end no session because the event before them is not an open."""
    prv = F.col(PREV)
    return seq.where(_is(F.col(ACTION), CLOSE) & ~_is(prv.getField(ACTION), OPEN)).select(
        ID, USER, TS, prv.getField(ACTION).alias("prev_action_type")
    )


def next_event_columns(seq: DataFrame) -> DataFrame:
    """Each event with the time and action of the same user's next event."""
    return seq.select(
        ID,
        USER,
        ACTION,
        TS,
        F.col(NEXT).getField(TS).alias("next_action_time"),
        F.col(NEXT).getField(ACTION).alias("next_action_type"),
    )


def user_totals(pairs: DataFrame) -> DataFrame:
    """Per user: ``total_hours`` over all sessions and ``n_sessions``."""
    return pairs.groupBy(USER).agg(
        tm.micros_to_hours(F.sum("duration_micros")).alias("total_hours"),
        F.count(F.lit(1)).alias("n_sessions"),
    )


def top_users(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most hours; ties go to the smaller user id.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so the ranking never gathers
    all users in one place.
    """
    top = user_totals(pairs).orderBy(F.col("total_hours").desc(), F.col(USER).asc()).limit(k)
    w = Window.orderBy(F.col("total_hours").desc(), F.col(USER).asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), USER, "total_hours", "n_sessions"
    ).orderBy("rank")


def duration_percentiles(pairs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of closed-session durations (seconds) per day.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial-aggregated on the map side; its rank error is ``n / accuracy``.
    """
    secs = F.col("duration_micros").cast("double") / F.lit(1e6)
    pct = F.percentile_approx(secs, [0.5, 0.9, 0.99], accuracy)
    return (
        pairs.where(F.col("closed"))
        .groupBy("session_date")
        .agg(F.count(F.lit(1)).alias("n_sessions"), pct.alias("_p"))
        .select(
            "session_date",
            "n_sessions",
            F.col("_p")[0].alias("p50"),
            F.col("_p")[1].alias("p90"),
            F.col("_p")[2].alias("p99"),
        )
    )


def split_at_midnight(pairs: DataFrame) -> DataFrame:
    """Cut each session at midnight: one row per session and calendar day it
    covers, with the microseconds spent on that day (``id_user, day, micros``).

    A session of zero length counts on its opening day; one with a negative
    duration (an open later than the run clock) keeps it on its opening day.
    Each session expands into its own days with ``sequence``, so no session
    is ever paired with another.
    """
    o, c = F.col("open_time"), F.col("close_time")
    last_day = F.when(c > o, F.to_date(tm.shift(c, seconds=-0.000001))).otherwise(F.to_date(o))
    days = F.sequence(F.to_date(o), last_day, F.expr("INTERVAL 1 DAY"))
    seg = pairs.select(USER, "open_time", "close_time", F.explode(days).alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add("day", 1).cast("timestamp_ntz")
    start = F.when(c > o, F.greatest(o, day_start)).otherwise(o)
    end = F.when(c > o, F.least(c, day_end)).otherwise(c)
    return seg.select(USER, "day", tm.elapsed_micros(start, end).alias("micros"))


def daily_hours_split(pairs: DataFrame) -> DataFrame:
    """Hours per user and calendar day with sessions split at midnight."""
    return (
        split_at_midnight(pairs)
        .groupBy(USER, F.col("day").alias("session_date"))
        .agg(tm.micros_to_hours(F.sum("micros")).alias("total_hours"))
    )
