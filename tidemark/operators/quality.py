"""Table constraints as checks over DataFrames.

Parquet tables enforce no ``NOT NULL``, ``CHECK`` or ``PRIMARY KEY``.  These
operators return the violating rows instead, so a job can quarantine them and
keep the clean rest.  All of them are filters or aggregations that Spark runs
map-side first; none gathers a key's rows in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _exact_in(col: Column, values: Sequence[str]) -> Column:
    return F.coalesce(col.isin(list(values)), F.lit(False))


def check_not_null(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """One row ``(key, column)`` per row and required column that is NULL."""
    parts = [
        df.where(F.col(c).isNull()).select(F.col(key), F.lit(c).alias("column")) for c in cols
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def domain_violation(col: str, values: Sequence[str], max_len: int | None = None) -> Column:
    """True when ``col`` is not NULL and outside ``values`` (exact text) or longer
    than ``max_len`` characters.  NULL passes."""
    c = F.col(col)
    bad = ~_exact_in(c, values)
    if max_len is not None:
        bad = bad | (F.length(c) > F.lit(max_len))
    return c.isNotNull() & bad


def check_domain(df: DataFrame, key: str, col: str, values: Sequence[str], max_len: int | None = None) -> DataFrame:
    """Rows whose ``col`` breaks the domain: ``key, col, n_chars``."""
    return df.where(domain_violation(col, values, max_len)).select(
        key, col, F.length(col).cast("int").alias("n_chars")
    )


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that are NULL or occur in more than one row.

    Returns the key columns, ``n_rows`` and ``n_distinct`` (different full rows
    among them).  Counting full rows first and keys second is two partial
    aggregations: a key held by a third of the table still shuffles only one
    row per distinct full row and map task.
    """
    keys = list(keys)
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(*keys).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return per_key.where((F.col("n_rows") >= 2) | any_null)


def reasons(df: DataFrame, rules: Iterable[tuple[str, Column]], key: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row and broken rule: ``key, reason, *keep``.

    The rules become an array of reason names that is exploded, so the input
    is scanned once however many rules there are.
    """
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (
        df.select(key, *keep, F.filter(names, lambda x: x.isNotNull()).alias("_r"))
        .select(key, F.explode("_r").alias("reason"), *keep)
    )


def deduplicate(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """One row per key.  Rows sharing a key are copies, so any one will do.

    Runs as a partial aggregation on the key: copies in the same map task are
    merged before the shuffle, and keys spread evenly over reducers.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
