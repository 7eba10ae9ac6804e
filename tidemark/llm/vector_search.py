"""Nearest vectors by inner product, through cross-polytope hashing.

Directions are turned by pseudo-random rotations (three rounds of random signs
and a fast Hadamard transform) and assigned to the nearest signed axis. Each
table has its own rotation. A query looks into the buckets of its nearest axes
in every table, and what it finds there is ranked by the exact inner product.

Buckets are made of directions alone, for each band of similar length by itself, so
that much longer vectors, which can be nearest in any direction, do not hide behind
others and are found as well. A query that finds too few is compared with all vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import written

#: Tables, and coordinates of the turned vectors whose axes are used, at most.
TABLES, COORDINATES = 4, 64
#: The share of the buckets that a query looks into in each table, whatever the number of
#: vectors. On random directions in 64 dimensions, a hard case, this finds 0.92 of the 20
#: nearest among 100 vectors and more among more, 0.98 among 2,000.
PROBED = 5 / 16
#: Stored vectors, and queries, of a bucket that meet in one task, about.
BLOCK = 4_096
_SALTS = 64


def _rotated(x: np.ndarray, table: int) -> np.ndarray:
    """``x`` padded to a power of two and rotated for ``table``."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    for signs in np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size)):
        x = x * signs
        step = 1
        while step < size:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), -1)
            step *= 2
        x /= np.sqrt(size)
    return x


def nearest_axes(x: np.ndarray, table: int, share: float) -> np.ndarray:
    """The nearest signed axes of each row, nearest first: a ``share`` of all, one at least."""
    x = _rotated(x, table)[:, :COORDINATES]
    both = np.concatenate([x, -x], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, : max(1, int(share * both.shape[1]))]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1)


def _hashed(rows: DataFrame, share: float, bare: bool = False) -> DataFrame:
    """``rows`` once for each bucket; if ``bare``, without the vectors."""

    def run(batches):
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                x = _matrix(part.column("vector"))
                vectors = pa.nulls(len(x), part.column("vector").type) if bare else part.column("vector")
                for table in range(TABLES):
                    axes = nearest_axes(x, table, share)
                    for k in range(axes.shape[1]):
                        extra = [pa.array(np.full(len(x), table, np.int32)), pa.array(axes[:, k].astype(np.int32))]
                        columns = [part.column("id"), vectors, part.column("dim"), part.column("band"), *extra]
                        yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "dim", "band", "table", "axis"])

    schema = "id bigint, vector array<double>, dim int, band int, table int, axis int"
    return rows.select("id", "vector", "dim", "band").mapInArrow(run, schema)


def _together(rows: DataFrame) -> DataFrame:
    """``rows`` in one bucket for each dimension."""
    return rows.select("id", "vector", "dim", F.lit(0).alias("band"), F.lit(-1).alias("table"), F.lit(0).alias("axis"))


def _band(length: Column) -> Column:
    """Vectors of one band differ in length by a factor of 1.4 at most; those of about length 1 share one."""
    return F.round(2 * F.log2(length)).cast("int")


def _best(k: int):
    """The ``k`` largest inner products of each query with one block of a bucket."""

    def run(queries: pa.Table, stored: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(stored):
            ids = stored.column("id").to_numpy()
            order = np.argsort(ids)
            x = _matrix(stored.column("vector").combine_chunks())[order]
            q = _matrix(queries.column("vector").combine_chunks())
            names = queries.column("id").to_numpy()
            for at in range(0, len(q), 256):
                scores = np.einsum("qd,sd->qs", q[at : at + 256], x)
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                who = np.repeat(names[at : at + 256], top.shape[1])
                found.append((who, ids[order][top].ravel(), np.take_along_axis(scores, top, 1).ravel()))
        return pa.table(dict(zip(("query", "id", "score"), map(np.concatenate, zip(*found)))))

    return run


def _compared(asked: DataFrame, asked_keys: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """``query, id, score`` of the best that queries find in their buckets.

    The queries and the stored vectors of a bucket are both dealt to blocks, and
    each task compares one block with one. ``asked_keys`` is ``asked``, for counting.
    """
    bucket = ["dim", "band", "table", "axis"]

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*bucket).agg((F.count(F.lit(1)) / BLOCK + 1).cast("int").alias(name))

    # a few hundred buckets for each dimension, whatever the number of vectors
    counts = written(blocks(stored, "stores").join(blocks(asked_keys, "crowds"), bucket), "vector-blocks")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.join(F.broadcast(counts), bucket).withColumn(own, F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))

    where = [*bucket, "stores", "crowds"]
    asked, stored = dealt(asked, "crowds", "stores"), dealt(stored, "stores", "crowds")
    return asked.groupBy(*where).cogroup(stored.groupBy(*where)).applyInArrow(_best(k), "query long, id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    ranking = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.groupBy("query", "id").agg(F.max("score").alias("score"))
    return found.withColumn("n", F.row_number().over(ranking)).where(F.col("n") <= k)


def nearest(vectors: DataFrame, every: int = 20, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row whose id is divisible by
    ``every``, the ``k`` other rows with the largest inner product that the
    search finds, ties to the smaller id.

    Vectors that are NULL, empty, zero or hold a NULL or non-finite component
    take no part, nor do rows without an id; vectors only meet others of their
    dimension. Equal vectors are searched once: of each set the ``k + 1``
    smallest ids are stored, as no result can hold more of them. There are fewer
    than ``k`` rows only where there are fewer others.
    """
    v = F.col("vector")
    usable = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & usable).select(
        "id", "vector", F.size(v).alias("dim"), F.xxhash64(v).alias("h1"), F.hash(v).alias("h2"),
        (F.col("id") % every == 0).alias("asks"), F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x)).alias("length"),
    )
    same = ["h1", "h2", "asks"]
    salted = Window.partitionBy(*same, F.pmod(F.xxhash64("id"), F.lit(_SALTS))).orderBy("id")
    first = rows.withColumn("n", F.row_number().over(salted)).where(F.col("n") <= k + 1)
    first = first.withColumn("n", F.row_number().over(Window.partitionBy(*same).orderBy("id")))
    distinct = written(first.where(F.col("n") <= k + 1), "distinct-vectors")
    sized = distinct.withColumn("band", _band(F.col("length")))
    stored = written(_hashed(sized, 0), "vector-buckets")
    bands = F.broadcast(sized.select("dim", "band").distinct())  # a handful for each dimension
    asking = distinct.where("asks and n = 1")
    asked, keys = (_hashed(asking.join(bands, "dim"), PROBED, bare) for bare in (False, True))
    best = written(_ranked(_compared(asked, keys, stored, k + 1), k + 1), "vector-found")
    enough = best.where(F.col("n") == k + 1).select(F.col("query").alias("id"))
    short = written(_together(asking.join(enough, "id", "left_anti")), "vector-queries")
    if not short.isEmpty():
        more = _compared(short, short, _together(distinct), k + 1)
        best = _ranked(best.drop("n").unionByName(more), k + 1)
    lists = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("found"))
    keys = asking.select(F.col("id").alias("query"), "h1", "h2")
    answers = written(lists.join(keys, "query").select("h1", "h2", "found"), "vector-answers")
    every_query = rows.where("asks").select(F.col("id").alias("query_id"), "h1", "h2")
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("query_id")), 1, k)
    return (
        every_query.join(answers, ["h1", "h2"])
        .select("query_id", F.posexplode(others).alias("rank", "f"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("f.id").alias("vec_id"), F.col("f.score").alias("score"))
    )
