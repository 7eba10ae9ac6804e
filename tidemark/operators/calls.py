"""Calls to the rate source: which are due, how they ended, when they ran.

A request (``logical_date, base_currency``) is repeated until a call brings a
JSON object, at most ``MAX_CALLS`` times. Each call is one row with its raw
answer; outcomes and times are derived from those rows whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import rates_json as rj
from tidemark.operators.rates import REQUEST, RUN

MAX_CALLS = 6
TIMEOUT_MS = 10_000
PAUSE_MS = 60_000
CALL_SCHEMA = "logical_date date, base_currency string, call_no int, elapsed_ms bigint, status int, body string"
CALL_COLUMNS = ["logical_date", "base_currency", "call_no", "elapsed_ms", "status", "body"]


def outcome() -> Column:
    """``timeout``, ``no_answer``, ``http_error``, ``bad_body`` or ``ok``, the first that applies."""
    return (
        F.when(F.col("elapsed_ms") > TIMEOUT_MS, "timeout")
        .when(F.col("status").isNull(), "no_answer")
        .when(~rj.succeeded(F.col("status")), "http_error")
        .when(~rj.is_object(F.col("body")), "bad_body")
        .otherwise("ok")
    )


def due(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Requests that need more calls, with ``calls_made``, the number landed so far."""
    made = landed.groupBy(*REQUEST).agg(
        F.max("call_no").alias("calls_made"), F.max(outcome() == "ok").alias("_answered")
    )
    return (
        requests.join(made, REQUEST, "left")
        .withColumn("calls_made", F.coalesce("calls_made", F.lit(0)))
        .where(~F.coalesce("_answered", F.lit(False)) & (F.col("calls_made") < MAX_CALLS))
        .select(*REQUEST, "calls_made")
    )


def replayed(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """The calls that ``requests`` (see ``due``) lead to when call n gets the row of
    ``answers`` with ``call_no`` n, or no answer without one."""
    numbers = F.sequence(F.col("calls_made") + 1, F.lit(MAX_CALLS))
    calls = requests.select(*REQUEST, F.explode(numbers).alias("call_no")).join(
        answers.select(*CALL_COLUMNS), [*REQUEST, "call_no"], "left"
    )
    answered = F.min(F.when(outcome() == "ok", F.col("call_no"))).over(Window.partitionBy(*REQUEST))
    made = calls.withColumn("_answered", answered).where(F.col("call_no") <= F.coalesce("_answered", F.lit(MAX_CALLS)))
    return made.select(*CALL_COLUMNS)


def call_log(landed: DataFrame) -> DataFrame:
    """Every call with its outcome and ``started_ms``, counted from the request's
    first call. An answer that came too late is not shown."""
    lasted = F.least(F.coalesce("elapsed_ms", F.lit(0)), F.lit(TIMEOUT_MS)) + PAUSE_MS
    earlier = Window.partitionBy(*REQUEST).orderBy("call_no").rowsBetween(Window.unboundedPreceding, -1)
    log = landed.withColumn("outcome", outcome()).withColumn("started_ms", F.coalesce(F.sum(lasted).over(earlier), F.lit(0)))
    answered = ~F.col("outcome").isin("timeout", "no_answer")
    return log.select(
        *REQUEST,
        "call_no",
        "started_ms",
        "outcome",
        F.when(answered, F.col("status")).alias("status"),
        F.when(answered, F.col("body")).alias("body"),
    )


def as_responses(log: DataFrame) -> DataFrame:
    """The call log in the shape of the fetch log: one run per request."""
    return log.select(
        F.xxhash64(*REQUEST, "call_no").alias("response_id"),
        *[F.lit(1).alias(c) if c == "run_no" else F.col(c) for c in RUN],
        F.col("call_no").alias("attempt"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        "status",
        "body",
    )
