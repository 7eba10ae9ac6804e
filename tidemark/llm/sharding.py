"""Documents cut into shards of near equal bytes, equal texts together.

Equal texts form atomic groups, ordered by a hash of the text; groups that exceed a
fair share by themselves come first and have a shard each. The rest of the order is
cut into contiguous shards so that the largest is as small as it can be: a binary
search finds the smallest capacity for which a greedy pass needs no more than the
wanted number of shards. Of the cuts that keep this capacity, those are taken whose
smallest shard is largest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.numbering import numbered

#: Groups are joined into at most this many atoms by hash, which bounds what
#: the driver sees whatever the input; a shard is off by one atom at most.
ATOMS = 1 << 16


def greedy_cuts(sizes: list[int], capacity: int) -> list[int]:
    """Where each shard after the first begins, filling shards up to ``capacity``."""
    cuts, load = [], 0
    for i, size in enumerate(sizes):
        if load and load + size > capacity:
            cuts.append(i)
            load = 0
        load += size
    return cuts


def least_capacity(sizes: list[int], shards: int) -> int:
    """The least largest sum of ``sizes`` cut into at most ``shards`` runs."""
    low, high = max(sizes, default=0), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(greedy_cuts(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where each of ``shards`` runs after the first begins: with the least largest
    sum, and then the greatest smallest one."""
    sums = np.concatenate(([0], np.cumsum(np.array(sizes, np.int64))))
    first = np.searchsorted(sums, sums - least_capacity(sizes, shards))

    def reached(least: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Ends that 0, 1, 2... runs of at least this sum can reach."""
        last = np.searchsorted(sums, sums - least, side="right")
        layers = [np.arange(len(sums)) == 0]
        for _ in range(shards):
            before = np.concatenate(([0], np.cumsum(layers[-1])))
            layers.append(before[np.maximum(last, first)] > before[first])
        return last, layers

    low, high = 0, int(sums[-1]) // shards
    while low < high:
        middle = (low + high + 1) // 2
        if reached(middle)[1][-1][-1]:
            low = middle
        else:
            high = middle - 1
    last, layers = reached(low)
    cuts, end = [], len(sizes)
    for layer in layers[-2:0:-1]:
        end = int(first[end] + np.flatnonzero(layer[first[end] : last[end]])[-1])
        cuts.append(end)
    return cuts[::-1]


def _giants(sizes: dict[int, int], shards: int) -> list[int]:
    """Atoms above a fair share of what is left, largest first; they need shards of their own."""
    left, found = sum(sizes.values()), []
    for atom in sorted(sizes, key=sizes.get, reverse=True)[: shards - 1]:
        if sizes[atom] * (shards - len(found)) <= left:
            break
        left -= sizes[atom]
        found.append(atom)
    return found


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    ``size`` is the text's UTF-8 bytes plus one, a NULL text counting none and
    having the checksum of no bytes. Rows with equal texts share a shard, NULL
    and empty texts too. Shards come out near equal in bytes. If one text's copies
    exceed a shard by themselves, it is larger, holds little else, and the others
    are near equal. Repeated rows each get a slot of their own. An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(ATOMS)).cast("int").alias("atom"),
    )
    sizes = {r["atom"]: r["size"] for r in rows.groupBy("atom").agg(F.sum("size").alias("size")).collect()}
    giants = _giants(sizes, shards)
    rest = sorted(sizes.keys() - set(giants))
    shard: Column = F.lit(len(giants))
    for cut in minimax_cuts([sizes[a] for a in rest], shards - len(giants)):
        shard = shard + (F.col("atom") >= (rest[cut] if cut < len(rest) else ATOMS)).cast("int")
    for place, atom in enumerate(giants):
        shard = F.when(F.col("atom") == atom, place).otherwise(shard)
    placed = rows.withColumn("shard", shard)
    spread = F.struct("doc_id", "size")
    return numbered(placed, "shard", spread, ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot"
    )
