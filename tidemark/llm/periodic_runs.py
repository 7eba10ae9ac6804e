"""Runs of words that repeat with a short period, as in looping or garbled text.

A run with period ``q`` holds a block of 2**k >= q words that begins at a multiple
of 2**(k-1), and the block's next occurrence in the window after it lies exactly
``q`` words on. So every such dyadic block asks for its next occurrence: its
occurrences are an interval of the suffix array, and a wavelet tree over that
array finds the smallest position above the block's own. Distances found are
candidate periods; each is extended as far as the words repeat.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: a run has at least this many periods and this many words
PERIODS, LEAST = 4, 6
#: words searched at once
BLOCK = 1 << 20
#: the shortest block; it serves all periods up to its length
_FIRST = 4


class WaveletTree:
    """Order statistics over any interval of an array of integers below 2**bits."""

    def __init__(self, values: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.concatenate(([0], np.cumsum(~ones))).astype(np.int32)
            self.levels.append((bit, zeros))
            values = np.concatenate((values[~ones], values[ones]))

    def successor(self, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
        """Smallest value greater than ``above`` among ``values[low:high]``, else -1."""
        rank, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:  # how many values are at most `above`
            za, zb = zeros[a], zeros[b]
            one = ((above + 1) >> bit & 1).astype(bool)
            rank += np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = rank < high - low
        out, a, b = np.zeros(len(low), np.int64), low, high
        for bit, zeros in self.levels:  # the value of the next rank
            za, zb = zeros[a], zeros[b]
            one = rank >= zb - za
            rank = np.where(one, rank - (zb - za), rank)
            out += one.astype(np.int64) << bit
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        return np.where(found, out, -1)


def _names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows by key, and for each row the place where its equals begin."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    new = np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
    name = np.empty(len(order), np.int64)
    name[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order, name


def _doubled(name: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``_names``, for blocks of twice the ``length`` that ``name`` stands for."""
    after = np.zeros(len(name), np.int64)
    after[:-length] = name[length:] + 1
    return _names(name * (len(name) + 1) + after)


def candidates(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Rows ``(position, period)`` for dyadic blocks that recur within their own length.

    ``words`` are the word numbers of many texts one after another and ``owner``
    the text of each; blocks of different texts never match. Suffixes are sorted
    as deep as the blocks are long, and a text without a repeated block, or too
    short for the periods that longer blocks serve, goes no deeper.
    """
    order, name = _names(owner * (int(words.max()) + 1) + words)
    places, length, found = np.arange(len(words)), 1, []
    while length < len(name):
        order, name = _doubled(name, length)
        length *= 2
        if length < _FIRST:
            continue
        sizes = np.bincount(name, minlength=len(name))
        repeated = sizes[name] > 1
        live = np.bincount(owner[repeated], minlength=int(owner[-1]) + 1) > 0
        live &= np.bincount(owner) >= max(LEAST, PERIODS * (length // 2 + 1) if length > _FIRST else LEAST)
        keep = live[owner]
        if not keep.any():
            break
        if not keep.all():
            owner, places = owner[keep], places[keep]
            order, name = _names(name[keep])
            sizes = np.bincount(name, minlength=len(name))
        at = np.arange(0, len(name), length // 2)
        at = at[sizes[name[at]] > 1]
        low = name[at]
        after = WaveletTree(order, len(name).bit_length()).successor(low, low + sizes[low], at)
        near = (after > 0) & (after <= at + length)
        found.append(np.column_stack((places[at[near]], (after - at)[near])))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def _reach(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of ``a`` and ``b`` are equal."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        other = np.flatnonzero(a[at : min(at + step, n)] != b[at : min(at + step, n)])
        if len(other):
            return at + int(other[0])
        at, step = at + step, step * 2
    return n


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """All runs ``(start, length, period)`` of each text of word numbers, by start and period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(t) for t in texts], np.int64)
    words, owner = np.concatenate(texts), np.repeat(np.arange(len(texts)), sizes)
    begins = np.cumsum(sizes) - sizes
    found = candidates(words, owner)
    found = found[np.lexsort((found[:, 0], found[:, 1]))]
    period, end = 0, 0
    for at, q in found.tolist():
        if q == period and at + q < end:
            continue  # lies in the run found last
        which = owner[at]
        text, at = texts[which], at - int(begins[which])
        after = at + q + _reach(text[at:], text[at + q :])
        before = at - _reach(text[:at][::-1], text[: at + q][::-1])
        period, end = q, after + int(begins[which])
        if after - before >= max(LEAST, PERIODS * q):
            runs[which].append((before, after - before, q))
    return [sorted(set(r), key=lambda run: (run[0], run[2])) for r in runs]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    if not runs:
        return b" ".join(words)
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep)])


def _search(split: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """Runs of each text, ``BLOCK`` words at a time."""
    number: dict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
    block, size = {}, 0
    for i, words in enumerate(split):
        if len(words) >= LEAST:
            block[i] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
            size += len(words)
        if block and (size >= BLOCK or i == len(split) - 1):
            for which, found in zip(block, find_runs(list(block.values()))):
                runs[which] = found
            block, size = {}, 0
    return runs


def collapse_runs(docs: DataFrame, text_col: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of each text and the text without their repetitions.

    Words are separated by ASCII white space and numbered from 0. A run is a
    longest stretch of words that repeats with its smallest ``period`` at least
    four times and has at least six words. ``runs`` lists ``start, length,
    period`` by start and period. ``collapsed`` keeps the words that are in the
    first period of every run that holds them, joined by one space. A NULL text
    has no words. Rows are treated one by one, so repeated rows stay and an empty
    table stays empty.
    """
    kind = "array<struct<start:bigint,length:bigint,period:bigint>>"
    spans = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    @F.arrow_udf(f"struct<runs:{kind},collapsed:string>")
    def search(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            split = [(t or b"").split() for t in texts.cast(pa.binary()).to_pylist()]
            found = _search(split)
            kept = pa.array([_collapsed(*both) for both in zip(split, found)], pa.binary()).cast(pa.string())
            listed = pa.array([[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in found], spans)
            yield pa.StructArray.from_arrays([listed, kept], ["runs", "collapsed"])

    columns = [docs[f"`{c}`"] for c in docs.columns]
    out = docs.select(F.struct(*columns).alias("row"), search(F.col(text_col)).alias("found"))
    return out.select("row.*", F.col("found.runs").alias(runs), F.col("found.collapsed").alias(collapsed))


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run with the most repetitions
    (the first of equals) and SHA-256 digests of the run list and the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    top = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda best, r: F.when(r.length * best.period > best.length * r.period, r).otherwise(best),
    )
    found = found.withColumn("top", top)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"),
    )
