"""Removal of passages that repeat line by line.

Every run of three consecutive lines is a window. Windows are hashed and
compared over the whole table; the first occurrence (by document id, then
position) stays, and the lines that any later occurrence covers go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import let, whole_row, written

WINDOW = 3


def _windows(text: Column) -> Column:
    """Array of (position, two hashes) of all three-line windows with some text."""

    def of(lines: Column) -> Column:
        def at(i: Column) -> Column:
            a, b, c = (F.get(lines, i + k) for k in range(WINDOW))
            return F.struct(
                i.alias("pos"),
                F.xxhash64(a, b, c).alias("h1"),
                F.xxhash64(c, b, a).alias("h2"),
                (F.length(F.trim(F.concat(a, b, c))) > 0).alias("filled"),
            )

        count = F.size(lines) - (WINDOW - 1)
        return F.when(count > 0, F.transform(F.sequence(F.lit(0), count - 1), at))

    return F.filter(let(F.split(text, "\n"), of), lambda w: w["filled"])


def _without(text: Column, starts: Column) -> Column:
    """The lines of ``text`` that no window beginning at one of ``starts``
    (ascending) covers. Overlapping windows merge: a gap is kept only where the
    next window begins after the previous one has ended."""

    def of(lines: Column) -> Column:
        def gap(i: Column) -> Column:
            begin = F.when(i > 0, F.get(starts, i - 1) + WINDOW).otherwise(0)
            end = F.coalesce(F.get(starts, i), F.size(lines))
            return F.slice(lines, begin + 1, F.greatest(end - begin, F.lit(0)))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(starts)), gap))

    return let(F.split(text, "\n"), of)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with later occurrences of repeated three-line passages cut out.

    Returns every input row with all its columns, ``text`` shortened where
    needed, plus ``n_lines`` and ``n_removed`` (both replace input columns of
    those names). A document that only repeats earlier ones keeps its row with
    an empty text.

    * NULL texts stay NULL with zero lines; texts of fewer than three lines
      have no window and stay whole; windows of blank lines do not count.
    * An occurrence that overlaps the first one within the same document is
      part of it, so three equal lines in a row survive.
    * Rows equal in id and text are one document and are treated alike; rows
      with the same id and different texts are ordered by a hash of the text.
      A NULL id sorts first.
    """
    text = F.col(f"row.`{text_col}`")
    keyed = docs.select(whole_row(docs).alias("row")).select(
        "row", F.col(f"row.`{id_col}`").alias("id"), F.xxhash64(text).alias("sig")
    )
    windows = keyed.select("id", "sig", F.explode(_windows(text)).alias("w")).select(
        "id", "sig", "w.pos", "w.h1", "w.h2"
    )
    here = F.struct("id", "sig", "pos")
    firsts = written(
        windows.groupBy("h1", "h2")
        .agg(F.min(here).alias("first"), F.max(here).alias("last"))
        .where("first <> last")
        .select("h1", "h2", "first"),
        "line-windows",
    )
    same_doc = F.col("first.id").eqNullSafe(F.col("id")) & (F.col("first.sig") == F.col("sig"))
    repeats = (
        windows.join(firsts, ["h1", "h2"])
        .where(~same_doc | (F.col("pos") >= F.col("first.pos") + WINDOW))
        .groupBy("id", "sig")
        .agg(F.sort_array(F.collect_set("pos")).alias("starts"))
    )
    k, r = keyed.alias("k"), repeats.alias("r")
    joined = k.join(r, F.col("k.id").eqNullSafe(F.col("r.id")) & (F.col("k.sig") == F.col("r.sig")), "left")
    n_lines = F.coalesce(F.size(F.split(text, "\n")), F.lit(0))
    kept = F.when(F.col("starts").isNotNull(), _without(text, F.col("starts")))
    out = joined.select("row", F.when(text.isNull(), 0).otherwise(n_lines).alias("n"), kept.alias("kept"))
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns}
    columns[text_col] = F.coalesce(F.array_join("kept", "\n"), text)
    columns["n_lines"] = F.col("n")
    columns["n_removed"] = F.when(F.col("kept").isNotNull(), F.col("n") - F.size("kept")).otherwise(0)
    return out.select(*[v.alias(c) for c, v in columns.items()])
