"""Incremental and streaming jobs over the input tables.

The streaming jobs replay a table as a stream in arrival order (see
``tidemark.streaming.replay``), run the streaming query to the end of the
input (``availableNow``), and return what the sink holds afterwards.  Run
again with the same ``out`` folder, a job resumes from its checkpoints and
commits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.sessions import AS_OF, CLEAN_COLUMNS, DAYS
from tidemark.sources import lake, storage
from tidemark.sources.tables import (
    RATE_RESPONSES,
    SESSION_EVENTS,
    STG_USER,
    read_dim_user,
    read_rate_responses,
    read_session_events,
    read_stg_user,
)
from tidemark.streaming import replay
from tidemark.streaming.dimension import DimensionStream
from tidemark.streaming.events import EventStream
from tidemark.streaming.rates import RateStream
from tidemark.streaming.session_state import SessionHoursStore

CUTOFFS = ("2026-10-22 00:00:00",)


def incremental_session_hours(
    spark: SparkSession, root: str, state: str | None = None, cutoffs=CUTOFFS, as_of=AS_OF, days: int = DAYS, **split
) -> DataFrame:
    """Daily session hours kept current over runs of newly received rows.

    The first runs take the rows received before each of ``cutoffs``, the last run
    takes the rest. Called again with the same ``state``, the job folds in the rows
    that the table has gained, however early they are dated, and recomputes open
    sessions and the window if the clock has moved.
    """
    store = SessionHoursStore(spark, state or storage.fresh_dir(spark, "incremental_session_hours"), as_of, days, **split)
    events = read_session_events(spark, root)
    for cutoff in cutoffs if not store.committed_updates() else ():
        store.apply(events.where(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")))
    store.apply(events)
    return store.result()


def streaming_session_hours(
    spark: SparkSession, root: str, out: str | None = None, slices: int = 8, as_of=AS_OF, days: int = DAYS, **split
) -> DataFrame:
    """Daily session hours maintained from the event table read as a stream.

    Called again with a later clock, the job recomputes open sessions and the window
    even if no row has come."""
    out = out or storage.fresh_dir(spark, "streaming_session_hours")
    replay.land(read_session_events(spark, root), f"{out}/landing", "received_at", slices, "id")
    store = SessionHoursStore(spark, f"{out}/state", as_of, days, **split)
    replay.follow(spark, f"{out}/landing", SESSION_EVENTS, lambda rows, _: store.apply(rows), f"{out}/checkpoint")
    if store.clock() != str(as_of):
        store.apply(spark.createDataFrame([], SESSION_EVENTS))
    return store.result()


def streaming_events_ingest(spark: SparkSession, root: str, out: str | None = None, slices: int = 8) -> DataFrame:
    """Validate, deduplicate and append session events from a stream."""
    out = out or storage.fresh_dir(spark, "streaming_events_ingest")
    replay.land(read_session_events(spark, root), f"{out}/landing", "received_at", slices, "id")
    job = EventStream(spark, f"{out}/state")
    replay.follow(spark, f"{out}/landing", SESSION_EVENTS, job.on_micro_batch, f"{out}/checkpoint")
    return job.clean().select(*CLEAN_COLUMNS)


def streaming_scd_merge(spark: SparkSession, root: str, out: str | None = None, null_safe: bool = False) -> DataFrame:
    """Apply staging batches to the dimension as they arrive, one merge per batch."""
    out = out or storage.fresh_dir(spark, "streaming_scd_merge")
    replay.land(read_stg_user(spark, root), f"{out}/landing", "batch_id")
    job = DimensionStream(spark, f"{out}/state", lambda: read_dim_user(spark, root), null_safe)
    replay.follow(spark, f"{out}/landing", STG_USER, job.on_micro_batch, f"{out}/checkpoint")
    job.finish()
    return job.current()


def streaming_rates_ingest(spark: SparkSession, root: str, out: str | None = None, slices: int = 8) -> DataFrame:
    """Rate ingest from fetch answers arriving as a stream; returns the lake."""
    out = out or storage.fresh_dir(spark, "streaming_rates_ingest")
    replay.land(read_rate_responses(spark, root), f"{out}/landing", "fetched_at", slices, "response_id")
    job = RateStream(spark, f"{out}/state", f"{out}/lake")
    replay.follow(spark, f"{out}/landing", RATE_RESPONSES, job.on_micro_batch, f"{out}/checkpoint")
    return lake.read(spark, f"{out}/lake")
