"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, eight bytes. Two fingerprints that differ in at
most two bits share at least six of their eight positional bytes, so the
inverted index is built on byte positions: a posting list holds the
fingerprints that agree in the bytes at six positions, one list for each
choice of six. Whatever meets in a list has reached the guaranteed minimum of
shared bytes, whatever meets in none has not; the bits are then verified.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import components
from tidemark.llm.staging import written

SEED = 42
MAX_BITS = 2
#: shingles handled at once; a multiple of 255, the most a byte can count
_CHUNK = 255 * 256


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the hashes of
    its word shingles. No words give 0; fewer words than a shingle are one."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    begins, ends = begins[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        parts = [joined[b:e] for b, e in zip(begins[at : at + _CHUNK], ends[at : at + _CHUNK])]
        hashes = np.zeros(-(-len(parts) // 255) * 255, np.uint64)
        hashes[: len(parts)] = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(parts))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp`` (a signed 64-bit integer) of every document, whole texts."""

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            fps = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"doc_id {kind}, fp bigint")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of ``n`` nodes over links ``a``-``b``."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        for end in (a, b):
            np.minimum.at(root, root[end], low)
            np.minimum.at(root, end, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _links(max_bits: int):
    """Verify the members of posting lists and emit links that join them."""
    flips = [sum(1 << i for i in c) for k in range(1, max_bits + 1) for c in combinations(range(16), k)]

    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            free = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()))
            which = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            fps = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            high, low = (free // 8 * 8).astype(np.uint64), (free % 8 * 8).astype(np.uint64)
            # only the two free bytes differ within a list
            key = which << 16 | (fps >> high & 255).astype(np.int64) << 8 | (fps >> low & 255).astype(np.int64)
            order = np.argsort(key)
            key, fps = key[order], fps[order]
            ends = []
            for flip in flips:
                other = key ^ flip
                at = np.minimum(np.searchsorted(key, other), len(key) - 1)
                hit = np.flatnonzero((key[at] == other) & (other > key))
                ends.append((hit, at[hit]))
            a, b = (np.concatenate(x) for x in zip(*ends))
            if len(a):
                root = _roots(len(key), a, b)
                moved = np.flatnonzero(root != np.arange(len(key)))
                ends = [pa.array(fps[x].view(np.int64)) for x in (moved, root[moved])]
                yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    return run


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fp, component_id`` of every document.

    Documents link when their fingerprints differ in at most ``max_bits`` (0 to
    2) bits; ``component_id`` is the smallest id that links lead to.

    Equal fingerprints are one node. A posting list holds at most 65,536 nodes,
    as only two bytes vary in it, and each node looks up the values one or two
    bits away, so no list is expanded into pairs.

    NULL and empty texts have fingerprint 0 and link like any other. Repeated
    rows come back as often as given. A NULL id is returned, but does not name
    a component unless no other member has an id.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2: the index guarantees six shared bytes only up to there")
    found = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = written(found.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprint-nodes")
    lists = []
    for i, j in combinations(range(8), 2):
        mask = ~(255 << 8 * i | 255 << 8 * j) & (2**64 - 1)
        signed = mask - 2**64 if mask >= 2**63 else mask
        lists.append(F.struct(F.lit(8 * j + i).alias("free"), F.col("fp").bitwiseAND(F.lit(signed)).alias("shared")))
    postings = (
        nodes.select("fp", F.explode(F.array(*lists)).alias("k"))
        .groupBy("k.free", "k.shared")
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
    )
    links = postings.select("fps", "free").mapInArrow(_links(max_bits), "a bigint, b bigint")
    classes = nodes.join(components(links).withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    named = written(classes.groupBy("root").agg(F.min("least").alias("component_id")), "fingerprint-components")
    by_fp = written(classes.join(named, "root").select("fp", "component_id"), "fingerprint-classes")
    return found.join(by_fp, "fp").select("doc_id", "fp", "component_id")
