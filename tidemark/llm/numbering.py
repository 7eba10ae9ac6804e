"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: rows that one sort numbers, about
CELL_ROWS = 2_000


def numbered(rows: DataFrame, group: str, spread: Column, order: list[str], name: str) -> DataFrame:
    """``rows`` with ``name``, counting from 0 without gaps within each ``group``.

    ``group`` must take few values, a few thousand at most: their counts are
    broadcast. A group is dealt to cells by a hash of ``spread``, as many as
    its size asks for; cells number their rows, and the counts of the cells
    before give the start. So a group that holds most rows is no single task.
    """
    sizes = rows.groupBy(group).agg((F.count(F.lit(1)) / CELL_ROWS + 1).cast("long").alias("_cells"))
    dealt = rows.join(F.broadcast(sizes), group).withColumn("_cell", F.pmod(F.xxhash64(spread), F.col("_cells")))
    counts = dealt.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select(group, "_cell", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_begin"))
    within = Window.partitionBy(group, "_cell").orderBy(*order)
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(begins, [group, "_cell"])
    return ranked.withColumn(name, F.col("_begin") + F.col("_rank")).drop("_cells", "_cell", "_begin", "_rank")
