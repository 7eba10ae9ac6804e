"""Incremental and streaming jobs end where the batch jobs end, and resume
without double counting when run again on the same state."""

from __future__ import annotations

import datetime as dt
import importlib
import os

import pytest

from tests.support import rows, same_rows
from tidemark.plans import dimension, rates, sessions, streams
from tidemark.sources.tables import DIM_USER, SESSION_EVENTS, STG_USER
from tidemark.streaming.dimension import DimensionStream
from tidemark.streaming.rates import RateStream


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_incremental_equals_full_and_resumes(spark, root, scratch_dir):
    full = rows(sessions.daily_session_hours(spark, root))
    state = os.path.join(scratch_dir, "state")
    first = streams.incremental_session_hours(spark, root, state=state)
    same_rows(rows(first), full)
    # A second run on the same state finds both updates committed: nothing changes.
    again = streams.incremental_session_hours(spark, root, state=state)
    same_rows(rows(again), full)


@pytest.mark.parametrize("compact_every", [None, 2])
def test_incremental_with_many_cutoffs(spark, root, scratch_dir, compact_every):
    cutoffs = ("2026-10-16 00:00:00", "2026-10-20 12:00:00", "2026-10-24 00:00:00", "2026-10-30 00:00:00")
    got = streams.incremental_session_hours(
        spark, root, state=os.path.join(scratch_dir, "s"), cutoffs=cutoffs, compact_every=compact_every
    )
    same_rows(rows(got), rows(sessions.daily_session_hours(spark, root)))


def test_streaming_session_hours(spark, root, scratch_dir):
    got = streams.streaming_session_hours(spark, root, out=scratch_dir, slices=5)
    same_rows(rows(got), rows(sessions.daily_session_hours(spark, root)))
    # Restarted on the same folder, the stream has nothing new and the result holds.
    again = streams.streaming_session_hours(spark, root, out=scratch_dir, slices=5)
    same_rows(rows(again), rows(got))


def test_streaming_events_ingest(spark, root, scratch_dir):
    got = streams.streaming_events_ingest(spark, root, out=scratch_dir, slices=4)
    same_rows(rows(got), rows(sessions.events_ingest(spark, root)))
    again = streams.streaming_events_ingest(spark, root, out=scratch_dir, slices=4)
    assert again.count() == got.count()


def test_streaming_scd_merge(spark, root, scratch_dir):
    got = streams.streaming_scd_merge(spark, root, out=scratch_dir)
    same_rows(rows(got), rows(dimension.scd_merge_batches(spark, root)))


def test_streaming_rates_ingest(spark, root, scratch_dir):
    got = streams.streaming_rates_ingest(spark, root, out=scratch_dir, slices=6)
    same_rows(rows(got), rows(rates.rates_etl(spark, root)))


def test_events_ingest_rerun_replaces_output(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = sessions.events_ingest(spark, root, out=scratch_dir).count()
    second = sessions.events_ingest(spark, root, out=scratch_dir).count()
    assert first == second == sessions.events_deduplicate(spark, root).where(
        "id_user IS NOT NULL AND date_action IS NOT NULL AND (action IS NULL OR action IN ('open', 'close'))"
    ).count()


def test_rates_etl_rerun_on_the_same_lake(spark, data_dir, scratch_dir):
    root = os.path.join(data_dir, "sf0.001")
    lake_path = os.path.join(scratch_dir, "lake")
    once = rows(rates.rates_etl(spark, root, lake_path=lake_path))
    twice = rows(rates.rates_etl(spark, root, lake_path=lake_path))
    same_rows(twice, once)


# Tables that grow between runs; their rows are made up for the tests.

AS_OF = "2026-10-24 12:00:00"


def _event(i, user, action, at, received=None):
    at = dt.datetime.fromisoformat(f"2026-10-{at}")
    return (i, user, action, at, dt.datetime.fromisoformat(f"2026-10-{received}") if received else at)


def _write_events(spark, folder, rows, mode="append"):
    spark.createDataFrame(rows, SESSION_EVENTS).coalesce(1).write.mode(mode).parquet(f"{folder}/session_events.parquet")


def test_incremental_takes_new_rows_and_a_later_clock(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    _write_events(spark, scratch_dir, [_event(1, 5, "open", "23 10:00"), _event(2, 6, "open", "14 09:00"), _event(3, 6, "close", "14 10:00")])
    first = streams.incremental_session_hours(spark, scratch_dir, state=state, as_of=AS_OF)
    same_rows(rows(first), rows(sessions.daily_session_hours(spark, scratch_dir, as_of=AS_OF)))
    _write_events(spark, scratch_dir, [_event(4, 5, "close", "23 11:30", "24 02:00"), _event(5, 7, "open", "24 01:00")])
    second = streams.incremental_session_hours(spark, scratch_dir, state=state, as_of=AS_OF)
    same_rows(rows(second), rows(sessions.daily_session_hours(spark, scratch_dir, as_of=AS_OF)))
    later = "2026-10-26 12:00:00"
    third = streams.incremental_session_hours(spark, scratch_dir, state=state, as_of=later)
    expected = rows(sessions.daily_session_hours(spark, scratch_dir, as_of=later))
    assert len(expected) == 2
    same_rows(rows(third), expected)


def test_event_stream_takes_late_and_new_rows_once(spark, scratch_dir):
    _write_events(spark, scratch_dir, [_event(i, 5, "open", f"{10 + i} 10:00") for i in range(1, 9)] + [_event(9, 5, "open", "11 09:00", "20 10:00")])
    out = f"{scratch_dir}/out"
    assert streams.streaming_events_ingest(spark, scratch_dir, out=out, slices=3).count() == 9
    _write_events(spark, scratch_dir, [_event(3, 5, "open", "13 10:00"), _event(10, 5, "close", "02 10:00"), _event(11, None, "open", "20 10:00")])
    assert sorted(r["id"] for r in streams.streaming_events_ingest(spark, scratch_dir, out=out).collect()) == list(range(1, 11))


def _staging(spark, keys, batch):
    loaded = dt.datetime(2026, 10, 25 + batch)
    return spark.createDataFrame([(k, "Name", "Land", "Town", batch, loaded) for k in keys], STG_USER)


def test_staging_batch_in_parts_is_merged_whole(spark, scratch_dir):
    empty = lambda: spark.createDataFrame([], DIM_USER)
    job = DimensionStream(spark, scratch_dir, empty)
    job.on_micro_batch(_staging(spark, ["u1"], 1), 0)
    job.on_micro_batch(_staging(spark, ["u2"], 1), 1)
    job.on_micro_batch(_staging(spark, ["u2"], 1), 1)  # replayed after a stop
    job.on_micro_batch(_staging(spark, ["u3"], 2), 2)
    assert sorted(r["user_bk"] for r in job.current().collect()) == ["u1", "u2"]
    DimensionStream(spark, scratch_dir, empty).finish()
    assert sorted(r["user_bk"] for r in job.current().collect()) == ["u1", "u2", "u3"]
    with pytest.raises(ValueError, match="batch"):
        job.on_micro_batch(_staging(spark, ["u4"], 2), 3)


def test_rate_stream_lists_every_failed_run(spark, root, scratch_dir):
    streams.streaming_rates_ingest(spark, root, out=scratch_dir, slices=4)
    found = RateStream(spark, f"{scratch_dir}/state", f"{scratch_dir}/lake").rejected()
    same_rows(rows(found), rows(rates.rates_rejected_days(spark, root).select(*found.columns)))


def test_jobs_that_write_take_empty_tables(spark, scratch_dir):
    _write_events(spark, scratch_dir, [])
    assert sessions.events_ingest(spark, scratch_dir).count() == 0
    assert sessions.events_validate_quarantine(spark, scratch_dir).count() == 0
    assert sessions.session_hours_full_history(spark, scratch_dir).count() == 0


def test_incremental_takes_rows_received_before_the_newest_seen(spark, scratch_dir):
    state = f"{scratch_dir}/state"
    _write_events(spark, scratch_dir, [_event(1, 5, "open", "23 10:00"), _event(2, 6, "open", "24 11:00")])
    streams.incremental_session_hours(spark, scratch_dir, state=state, as_of=AS_OF)
    _write_events(spark, scratch_dir, [_event(3, 5, "close", "23 10:30"), _event(4, 7, "open", "24 11:00"), _event(1, 5, "open", "23 10:00")])
    second = streams.incremental_session_hours(spark, scratch_dir, state=state, as_of=AS_OF)
    expected = rows(sessions.daily_session_hours(spark, scratch_dir, as_of=AS_OF))
    assert sorted(r[2] for r in expected) == [0.5, 1.0, 1.0]
    same_rows(rows(second), expected)


def test_session_stream_follows_the_clock_without_new_rows(spark, scratch_dir):
    _write_events(spark, scratch_dir, [_event(1, 5, "open", "23 10:00"), _event(2, 6, "open", "25 11:00")])
    streams.streaming_session_hours(spark, scratch_dir, out=f"{scratch_dir}/out", slices=2, as_of=AS_OF)
    later = "2026-10-26 12:00:00"
    moved = streams.streaming_session_hours(spark, scratch_dir, out=f"{scratch_dir}/out", slices=2, as_of=later)
    same_rows(rows(moved), rows(sessions.daily_session_hours(spark, scratch_dir, as_of=later)))


def test_staging_batches_of_very_unequal_size(spark, scratch_dir):
    """Batches made up for the test, the first far larger than the others and in many files."""
    sizes = {1: 5000, 2: 3, 3: 1, 4: 2, 5: 4}
    staged = [(f"u{k}", f"Name {b}", "Land", f"Town {k % 7}", b, dt.datetime(2026, 10, 25 + b)) for b, n in sizes.items() for k in range(n)]
    spark.createDataFrame(staged, STG_USER).repartition(6).write.parquet(f"{scratch_dir}/stg_user.parquet")
    spark.createDataFrame([], DIM_USER).write.parquet(f"{scratch_dir}/dim_user.parquet")
    got = streams.streaming_scd_merge(spark, scratch_dir, out=f"{scratch_dir}/out")
    same_rows(rows(got), rows(dimension.scd_merge_batches(spark, scratch_dir)))


STREAMS = {
    "events": (streams.streaming_events_ingest, "tidemark.sources.snapshots.publish", 5, sessions.events_ingest),
    "sessions": (streams.streaming_session_hours, "tidemark.sources.snapshots.publish", 6, sessions.daily_session_hours),
    "rates": (streams.streaming_rates_ingest, "tidemark.sources.lake.write", 2, rates.rates_etl),
    "dimension": (streams.streaming_scd_merge, "tidemark.sources.snapshots.publish", 6, dimension.scd_merge_batches),
    "landing": (streams.streaming_events_ingest, "tidemark.sources.snapshots.file_system", 16, sessions.events_ingest),
}


@pytest.mark.parametrize("case", STREAMS)
def test_a_stopped_stream_resumes(spark, root, scratch_dir, monkeypatch, case):
    """The job dies before its n-th write (or look at a folder) and is started again."""
    job, step, n, batch = STREAMS[case]
    module, _, name = step.rpartition(".")
    whole, done = getattr(importlib.import_module(module), name), []

    def dying(*args, **kwargs):
        done.append(1)
        if len(done) == n:
            raise OSError("stopped")
        return whole(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(step, dying)
        with pytest.raises(Exception, match="stopped"):
            job(spark, root, out=scratch_dir)
    same_rows(rows(job(spark, root, out=scratch_dir)), rows(batch(spark, root)))
