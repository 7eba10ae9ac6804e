"""Intermediate tables in the shared work folder.

A job that reads a costly step more than once, or whose lineage would grow,
writes that step as Parquet under ``spark.checkpoint.dir`` and reads it back:
a lost executor then costs a reread, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.storage import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back from there."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that no name can clash."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns])


def row_key(id_col: str, text_col: str) -> Column:
    """A key that tells rows apart by id and text, never NULL; missing ids sort last."""
    return F.struct(
        F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("h1"), F.hash(text_col).alias("h2"),
    )
