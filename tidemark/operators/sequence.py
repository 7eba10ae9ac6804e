"""Neighbours in a per-key sequence, safe against hot keys.

``LEAD``/``LAG`` over ``PARTITION BY key`` sends every row of a key to one
task.  One shared account can hold a large share of all events, so that task
would have to sort and buffer a large share of the table.  This module cuts
the sequence of each key into pieces of about ``split_rows`` rows instead:

1. Rows are sampled by a hash of their place in the sequence (time and id),
   about ``SAMPLES`` for each piece, and every ``SAMPLES``-th of a key begins a
   new piece.  Places are counted, not hours, so a burst within a minute or a
   version that starts a thousand years early is cut like anything else.  A key
   of fewer rows stays whole.
2. The window runs over ``(key, piece)``, so no task holds much more than
   ``split_rows`` rows of a key.
3. The first and last row of each piece are found with a partial aggregation
   (two rows per piece and map task cross the shuffle), neighbouring pieces are
   linked with a window over the key, and the result is joined back on
   ``(key, piece)`` to fill the neighbours at piece edges.

The sample decides only where pieces begin, never what a row's neighbours are.

Repeated deliveries (rows with the same ``tiebreak`` id, which are copies of
one event) sort next to each other and are dropped inside the same window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.storage import fresh_dir

PIECE = "_piece"
SPLIT = "_split"
NEXT = "next_event"
PREV = "prev_event"

DEFAULT_SPLIT_ROWS = 2_000_000
#: sampled rows per piece; a piece's size is off by about one in sqrt(SAMPLES)
SAMPLES = 400


def _cuts(df: DataFrame, key: str, order: Sequence[str], split_rows: int) -> DataFrame:
    """``key, _blocks`` of every key that is cut: the places where its second and
    later pieces begin, ascending, in blocks of about the root of their number."""
    step = max(1, split_rows // SAMPLES)
    place = F.struct(*order)
    sample = df.select(key, place.alias("_at")).where(F.pmod(F.xxhash64(*order), F.lit(step)) == 0)
    nth = F.row_number().over(Window.partitionBy(key).orderBy("_at"))
    begins = sample.withColumn("_nth", nth).where(F.col("_nth") % (split_rows // step) == 0)
    sorted_cuts = begins.groupBy(key).agg(F.sort_array(F.collect_set("_at")).alias("_cuts"))
    width = F.ceil(F.sqrt(F.size("_cuts"))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size("_cuts"), width), lambda i: F.slice("_cuts", i, width))
    return sorted_cuts.select(key, blocks.alias("_blocks"))


def assign_pieces(
    df: DataFrame, key: str, order: Sequence[str], split_rows: int = DEFAULT_SPLIT_ROWS
) -> tuple[DataFrame, bool]:
    """Add ``_piece`` (and ``_split`` when any key is cut); return whether any was.

    Pieces of a key are consecutive ranges of the ``order`` columns and are
    numbered in that order, so a window over ``(key, _piece)`` with the same
    order sees each key's rows in order, piece after piece.
    """
    spark = df.sparkSession
    cuts = _cuts(df, key, order, split_rows)
    path = fresh_dir(spark, "sequence-cuts")
    cuts.write.parquet(path)
    cuts = spark.read.schema(cuts.schema).parquet(path)
    if cuts.isEmpty():
        return df.withColumn(PIECE, F.lit(0).cast("bigint")), False
    place, blocks = F.struct(*order), F.col("_blocks")
    # No broadcast hint: Spark broadcasts the cuts while they are small.
    found = df.join(cuts, key, "left").withColumn("_block", F.size(F.filter(blocks, lambda b: b[0] <= place)) - 1)
    within = F.size(F.filter(F.get(blocks, F.col("_block")), lambda cut: cut <= place))
    piece = F.when(F.col("_block") >= 0, F.col("_block") * F.size(blocks[0]) + within).otherwise(0)
    found = found.withColumn(PIECE, piece.cast("bigint")).withColumn(SPLIT, blocks.isNotNull())
    return found.drop("_blocks", "_block"), True


def with_neighbors(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    carry: Sequence[str] = (),
    *,
    split_rows: int = DEFAULT_SPLIT_ROWS,
    previous: bool = True,
) -> DataFrame:
    """Drop repeated deliveries and attach each row's neighbours within ``key``.

    Rows are ordered by ``(ts, tiebreak)``.  The result has every input column
    plus ``next_event`` (and, if ``previous``, ``prev_event``): structs of
    ``ts``, ``tiebreak`` and the ``carry`` columns of the following (preceding)
    row, NULL at the end (start) of the key's sequence.  Rows with a NULL
    ``key`` or ``ts`` should be removed by the caller first.
    """
    fields = [ts, tiebreak, *[c for c in carry if c not in (ts, tiebreak)]]
    row = F.struct(*[F.col(c) for c in fields])

    pieced, split = assign_pieces(df, key, [ts, tiebreak], split_rows)
    w = Window.partitionBy(key, PIECE).orderBy(ts, tiebreak)

    # Copies of one delivery share ``tiebreak`` and sort next to each other.
    before = F.lag(F.struct(F.col(tiebreak).alias("v"))).over(w)
    deduped = pieced.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.col("_before.v").eqNullSafe(F.col(tiebreak))
    ).drop("_before")

    out = deduped.withColumn(NEXT, F.lead(row).over(w)).withColumn(PREV, F.lag(row).over(w))
    if not split:
        out = out.drop(PIECE)
        return out if previous else out.drop(PREV)

    # Link the pieces of split keys: first and last row of each piece.  They
    # come from a partial aggregation over the pieced rows, not from the
    # window's output, so the sort behind the window runs once.  Copies of a
    # delivery do not change a minimum or a maximum.
    edges = (
        pieced.where(F.col(SPLIT))
        .groupBy(key, PIECE)
        .agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    )
    wk = Window.partitionBy(key).orderBy(PIECE)
    links = edges.select(
        key,
        PIECE,
        F.lead("_first").over(wk).alias("_next_first"),
        F.lag("_last").over(wk).alias("_prev_last"),
    )
    fixed = out.join(links, on=[key, PIECE], how="left")
    fixed = fixed.withColumn(NEXT, F.coalesce(F.col(NEXT), F.col("_next_first")))
    fixed = fixed.withColumn(PREV, F.coalesce(F.col(PREV), F.col("_prev_last")))
    fixed = fixed.drop("_next_first", "_prev_last", PIECE, SPLIT)
    return fixed if previous else fixed.drop(PREV)
