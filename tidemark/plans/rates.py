"""Exchange-rate jobs: ingest, backfill, reruns and reports over the lake.

Inputs are the fetch log ``rate_responses`` (every attempt, with the raw
answer) and ``stored_rates`` (the lake as previously written, flat).  Jobs
that write take a lake folder; by default new partitions go to a fresh folder
under the session's work root, and the result shows them over ``stored_rates``
where the job starts from an existing lake.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import calls
from tidemark.operators import rates as R
from tidemark.sources import lake, snapshots, storage
from tidemark.sources.tables import read_rate_responses, read_stored_rates, read_table

log = logging.getLogger(__name__)

#: Makes the calls for requests with ``calls_made`` and returns one row per call.
Source = Callable[[DataFrame], DataFrame]

START = "2026-05-01"
END = "2026-10-31"
RERUN_DAY = "2026-07-05"
LAKE_MONTH = ("2026-07-01", "2026-07-31")
FILL_RANGE = ("2026-05-01", "2026-09-30")
TREND_ORIGIN = "2026-05-01"


class RejectedDaysError(RuntimeError):
    """Raised after an ingest wrote its good days, listing every rejected one."""

    def __init__(self, rejected: list[tuple]):
        self.rejected = rejected
        lines = "\n".join(f"{d} {b} run {r}: {why}" for d, b, r, why in rejected)
        super().__init__(f"{len(rejected)} fetch runs produced no rates:\n{lines}")


@dataclass
class IngestReport:
    lake: str
    rejected: str  # folder of the rejected-runs report
    counts: str  # folder of rows written per partition

    def raise_for_rejected(self, spark: SparkSession) -> None:
        """End the job in error when any run was rejected (after the writes).

        There is one line per rejected run, and runs are daily per base."""
        rows = spark.read.parquet(self.rejected).orderBy(*R.RUN).collect()
        if rows:
            raise RejectedDaysError([tuple(r) for r in rows])


def _select_bases(responses: DataFrame, bases: Sequence[str] | str | None) -> DataFrame:
    """Rows of the wanted bases: codes in a list or separated by commas, or ``"*"`` for all."""
    if not bases:
        raise ValueError("no base currency is set")
    if bases == "*":
        return responses
    return responses.where(F.col("base_currency").isin(_codes(bases)))


def _codes(bases: Sequence[str] | str) -> list[str]:
    return [b.strip() for b in (bases.split(",") if isinstance(bases, str) else bases)]


def ingest(
    spark: SparkSession,
    responses: DataFrame,
    lake_path: str,
    bases: Sequence[str] | str,
    report_path: str | None = None,
    requests: DataFrame | None = None,
) -> IngestReport:
    """Validate, flatten and write fetched answers into the lake.

    ``bases`` is a list of base codes or ``"*"`` for every base in the log;
    an empty value, like an empty ``lake_path``, fails before anything is read.
    ``requests`` (``logical_date, base_currency``) limits the ingest to those
    days.  Every accepted request replaces its own partition only.  Rejected
    runs go to ``<report>/rejected`` with their reason, rows per written
    partition to ``<report>/counts`` (and the log), numbered by run.
    """
    if not lake_path:
        raise ValueError("the lake path is not set")
    responses = _select_bases(responses, bases)
    if requests is not None:
        responses = responses.join(requests.select(*R.REQUEST), R.REQUEST, "left_semi")
    report_path = report_path or f"{lake_path}.reports"
    run = snapshots.following(spark, f"{report_path}/counts")

    # Judged once, used three times (lake rows, rejections, counts).  Cached,
    # not checkpointed: a lost block is recomputed from the fetch log.
    judged = R.judged_runs(responses).persist()
    try:
        rows = R.lake_rows(R.accepted_runs(judged))
        lake.write(rows, lake_path)
        rejected = snapshots.publish(R.rejected_runs(judged), f"{report_path}/rejected", run)
        counts = rows.groupBy(*lake.PARTITIONS).agg(F.count(F.lit(1)).alias("n_rows"))
        counts_path = snapshots.publish(counts, f"{report_path}/counts", run)
    finally:
        judged.unpersist()
    log_counts(spark, counts_path)
    return IngestReport(lake_path, rejected, counts_path)


def log_counts(spark: SparkSession, counts_path: str) -> None:
    """Log the rows written to every partition, and the totals. The partitions
    come to the driver a part at a time."""
    n_parts = n_rows = 0
    for r in spark.read.parquet(counts_path).toLocalIterator():
        n_parts += 1
        n_rows += r["n_rows"]
        log.info("rate ingest wrote %s rows to base_currency=%s/date=%s", r["n_rows"], r["base_currency"], r["date"])
    log.info("rate ingest wrote %s partitions, %s rows", n_parts, n_rows)


@dataclass
class _Target:
    """Where a job adds partitions: a lake folder, or, when none is given, a fresh
    folder over the flat table of stored rates, which is not copied."""

    spark: SparkSession
    root: str
    path: str | None
    label: str

    def __post_init__(self) -> None:
        if self.path is not None and not self.path:
            raise ValueError("the lake path is not set")
        self.flat = self.path is None
        self.path = self.path or f"{storage.fresh_dir(self.spark, self.label)}/lake"

    def stored(self) -> DataFrame:
        """The lake before the job."""
        return read_stored_rates(self.spark, self.root) if self.flat else lake.read(self.spark, self.path)

    def result(self) -> DataFrame:
        """The lake after the job."""
        new = lake.read(self.spark, self.path)
        return lake.overlaid(self.stored(), new) if self.flat else new


# ------------------------------------------------------------------- jobs


def rates_etl(spark: SparkSession, root: str, lake_path: str | None = None, bases="*", strict: bool = False) -> DataFrame:
    """Daily ingest of every fetched day and base into a lake; returns the lake.

    With ``strict=True`` the job raises after writing when any run was rejected.
    """
    if lake_path is None:
        lake_path = f"{storage.fresh_dir(spark, 'rates_etl')}/lake"
    report = ingest(spark, read_rate_responses(spark, root), lake_path, bases)
    if strict:
        report.raise_for_rejected(spark)
    return lake.read(spark, lake_path)


def rates_backfill(spark: SparkSession, root: str, lake_path: str | None = None, start=START, end=END) -> DataFrame:
    """Fill the lake's missing days since ``start``, leaving stored partitions alone.

    The plan is recomputed from the lake's partitions on every run, so a run
    restarted after a stop skips what was already written.  Unfilled days are
    reported with a reason under ``<lake>.reports/unfilled``.
    """
    target = _Target(spark, root, lake_path, "rates_backfill")
    responses = read_rate_responses(spark, root)
    planned, run = _plan(target, responses.select("base_currency"), start, end)
    ingest(spark, responses, target.path, "*", requests=planned)
    _report_unfilled(target, planned, responses, run)
    return target.result()


def _plan(target: _Target, bases: DataFrame, start, end) -> tuple[DataFrame, int]:
    """The missing days and bases, written down before the lake changes, and the
    number of this run."""
    folder = f"{target.path}.reports/plan"
    run = snapshots.following(target.spark, folder)
    planned = R.plan_requests(bases, target.stored(), start, end)
    return target.spark.read.schema(planned.schema).parquet(snapshots.publish(planned, folder, run)), run


def _report_unfilled(target: _Target, planned: DataFrame, responses: DataFrame, run: int) -> str:
    asked = responses.join(planned, R.REQUEST, "left_semi")
    return snapshots.publish(R.unfilled(planned, R.judged_runs(asked)), f"{target.path}.reports/unfilled", run)


class UnfilledDaysError(RuntimeError):
    """Raised after a live ingest stored its good days, listing every unfilled one."""


def _land(spark: SparkSession, planned: DataFrame, source: Source, landing: str) -> DataFrame:
    """Make the calls that ``planned`` still needs, land their raw answers, and
    return the log of all landed calls for ``planned``."""
    landed = snapshots.read_all(spark, landing, calls.CALL_SCHEMA)
    run = snapshots.following(spark, landing)
    snapshots.publish(source(calls.due(planned, landed)), landing, run)
    landed = snapshots.read_all(spark, landing, calls.CALL_SCHEMA)
    return calls.call_log(landed.join(planned, R.REQUEST, "left_semi"))


def _replay(spark: SparkSession, root: str) -> Source:
    answers = read_table(spark, root, "rate_source")
    return lambda requests: calls.replayed(requests, answers)


def rates_fetch_missing(
    spark: SparkSession, root: str, landing: str | None = None, source: Source | None = None, start=START, end=END
) -> DataFrame:
    """Ask the rate source for every day the lake lacks; one row per call with its outcome.

    Answers land in the folder ``landing``. A run over the same folder repeats no
    landed call. ``source`` makes the calls (``tidemark.sources.fetch.live_calls``);
    by default the table ``rate_source`` answers.
    """
    bases = read_table(spark, root, "rate_source").select("base_currency")
    planned = R.plan_requests(bases, read_stored_rates(spark, root), start, end)
    return _land(spark, planned, source or _replay(spark, root), landing or storage.fresh_dir(spark, "rate_calls"))


def rates_live_ingest(
    spark: SparkSession,
    root: str,
    lake_path: str | None = None,
    bases="*",
    source: Source | None = None,
    start=START,
    end=END,
    strict: bool = False,
) -> DataFrame:
    """Find the days the lake lacks, ask the source for them, store the good answers; returns the lake.

    ``source`` makes the calls (``tidemark.sources.fetch.live_calls``) for the
    ``bases`` given, or for all bases that the lake holds; without one, the table
    ``rate_source`` answers. Raw answers land under ``<lake>.reports/calls`` before
    they are judged, so a restarted run repeats no landed call. Unfilled days are written to
    ``<lake>.reports/unfilled`` with a reason. With ``strict=True``, as in a
    scheduled run, the job then ends in an error that lists them.
    """
    target = _Target(spark, root, lake_path, "rates_live_ingest")
    if source and bases and bases != "*":
        asked = spark.createDataFrame([(code,) for code in _codes(bases)], "base_currency string")
    else:
        asked = _select_bases(target.stored() if source else read_table(spark, root, "rate_source"), bases)
    planned, run = _plan(target, asked.select("base_currency"), start, end)
    log_rows = _land(spark, planned, source or _replay(spark, root), f"{target.path}.reports/calls")
    responses = calls.as_responses(log_rows)
    ingest(spark, responses, target.path, "*")
    unfilled = spark.read.parquet(_report_unfilled(target, planned, responses, run))
    if strict and (rows := unfilled.orderBy(*R.REQUEST).collect()):
        raise UnfilledDaysError("\n".join([f"{len(rows)} days have no rates:", *(f"{d} {b}: {why}" for d, b, why in rows)]))
    return target.result()


def rates_rerun_day(spark: SparkSession, root: str, lake_path: str | None = None, day=RERUN_DAY) -> DataFrame:
    """Rerun the ingest of one logical date: only that day's partitions change."""
    target = _Target(spark, root, lake_path, "rates_rerun_day")
    responses = read_rate_responses(spark, root).where(F.col("logical_date") == F.lit(day).cast("date"))
    ingest(spark, responses, target.path, "*")
    return target.result()


def rates_plan(spark: SparkSession, root: str, start=START, end=END) -> DataFrame:
    """Fetch requests still needed: days and bases without a stored partition."""
    responses = read_rate_responses(spark, root)
    return R.plan_requests(responses.select("base_currency"), read_stored_rates(spark, root), start, end)


def rates_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch run: attempts, final status, success, first and last fetch time."""
    return R.fetch_outcomes(read_rate_responses(spark, root))


def rates_latest_response(spark: SparkSession, root: str) -> DataFrame:
    """Raw answer of the highest run whose fetch succeeded, per day and base."""
    return R.latest_success(read_rate_responses(spark, root))


def rates_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted answer flattened to one row per quoted currency."""
    return R.normalize(R.accepted_runs(R.judged_runs(read_rate_responses(spark, root))))


def rates_rejected_days(spark: SparkSession, root: str) -> DataFrame:
    """Fetch runs that yield no rates, with the first reason that applies."""
    return R.rejected_runs(R.judged_runs(read_rate_responses(spark, root)))


def rates_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows each accepted fetch run produces."""
    return R.row_counts(R.accepted_runs(R.judged_runs(read_rate_responses(spark, root))))


def rates_stale_days(spark: SparkSession, root: str) -> DataFrame:
    """Lake partitions holding rates of an earlier (or later) day than their logical date."""
    return R.stale_partitions(read_stored_rates(spark, root))


def rates_lake_read(spark: SparkSession, root: str, start=LAKE_MONTH[0], end=LAKE_MONTH[1]) -> DataFrame:
    """One month of the lake, all bases; the filter reaches the Parquet scan."""
    stored = read_stored_rates(spark, root)
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return stored.where((F.col("date") >= lo) & (F.col("date") <= hi)).select(*lake.COLUMNS)


def cross_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate between every ordered pair of codes of a partition, through its base."""
    return R.cross_rates(read_stored_rates(spark, root))


def rates_calendar_fill(spark: SparkSession, root: str, start=FILL_RANGE[0], end=FILL_RANGE[1]) -> DataFrame:
    """A rate for every calendar day per base and code, carried forward over gaps."""
    return R.calendar_fill(read_stored_rates(spark, root), start, end)


def rates_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    """Change of each rate between consecutive publication days."""
    return R.day_over_day(read_stored_rates(spark, root))


def rates_monthly_average(spark: SparkSession, root: str) -> DataFrame:
    """Monthly average, minimum and maximum of each rate over publication days."""
    return R.monthly_stats(read_stored_rates(spark, root))


def rate_trend_regression(spark: SparkSession, root: str, origin=TREND_ORIGIN) -> DataFrame:
    """Log-linear trend (daily drift) of each rate per base over the lake's range."""
    return R.trend(read_stored_rates(spark, root), origin)


def rate_forecast_next_day(spark: SparkSession, root: str, origin=TREND_ORIGIN, window_days: int | None = None) -> DataFrame:
    """Forecast of each rate for the next publication day from its recent drift."""
    return R.forecast_next_day(read_stored_rates(spark, root), origin, window_days)


def rates_reconcile_lake(spark: SparkSession, root: str) -> DataFrame:
    """Stored partitions that a rerun would change, by currency code."""
    accepted = R.accepted_runs(R.judged_runs(read_rate_responses(spark, root)))
    return R.reconcile(read_stored_rates(spark, root), R.lake_rows(accepted))


def rates_convert_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each payment converted to the wanted currency with the lake rates valid on its date."""
    return R.convert_amounts(read_table(spark, root, "payments"), read_stored_rates(spark, root))


def payments_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Monthly payment totals in the base currency by the payer's country at the time of payment."""
    payments = read_table(spark, root, "payments")
    return R.totals_by_country(payments, read_stored_rates(spark, root), read_table(spark, root, "dim_user"))


def payments_restate(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose value in the base currency changes once fetched rates correct the lake."""
    stored = read_stored_rates(spark, root)
    fetched = R.lake_rows(R.accepted_runs(R.judged_runs(read_rate_responses(spark, root))))
    return R.restated(read_table(spark, root, "payments"), stored, lake.overlaid(stored, fetched))
