"""Declared schemas and readers for the input tables.

Every table is read with an explicit schema so that a file with a drifted
type fails loudly instead of changing the meaning of a column.  Timestamps are
``timestamp_ntz``: wall-clock times without a zone, compared and subtracted
without any session time zone getting involved.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSION_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_user", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("date_action", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

DIM_USER = T.StructType(
    [
        T.StructField("user_sk", T.StringType()),
        T.StructField("user_bk", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("_valid_from", T.TimestampNTZType()),
        T.StructField("_valid_to", T.TimestampNTZType()),
    ]
)

STG_USER = T.StructType(
    [
        T.StructField("user_bk", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("batch_ts", T.TimestampNTZType()),
    ]
)

RATE_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("logical_date", T.DateType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("run_no", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The rate lake as stored: the logical date and the payload's own date are
# separate columns (a partition column must never shadow a file column).
STORED_RATES = T.StructType(
    [
        T.StructField("base_currency", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("rate", T.DoubleType()),
    ]
)

# What the rate source answers to each call for a day and base.
RATE_SOURCE = T.StructType(
    [
        T.StructField("logical_date", T.DateType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("call_no", T.IntegerType()),
        T.StructField("elapsed_ms", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("user_bk", T.StringType()),
        T.StructField("paid_at", T.TimestampNTZType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("from_currency", T.StringType()),
        T.StructField("to_currency", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "session_events": SESSION_EVENTS,
    "dim_user": DIM_USER,
    "stg_user": STG_USER,
    "rate_responses": RATE_RESPONSES,
    "stored_rates": STORED_RATES,
    "payments": PAYMENTS,
    "rate_source": RATE_SOURCE,
    "dim_user_churned": DIM_USER,
}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    schema = schema if schema is not None else SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_session_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "session_events")


def read_dim_user(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_user")


def read_stg_user(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stg_user")


def read_rate_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rate_responses")


def read_stored_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_rates")
