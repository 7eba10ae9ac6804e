"""Removal of long word sequences that occur in an earlier document.

The words of all documents form a De Bruijn graph whose edges are runs of
``K`` words. Of every window only the edge with the least hash is kept, which
the window's copies choose alike. Where all sources of an edge go on in the same
way on both sides, the edge lies on a nonbranching path: the path is compacted
to one record with its smallest source, and a join tells every source whether it
is a repeat. Where sources part, their windows are compared one by one, by their
coordinates.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import written

WINDOW, K = 50, 25
#: Text hashed at once, in bytes; longer documents are cut at white space.
_PIECE = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _mixed(h: np.ndarray) -> np.ndarray:
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53), (33, 1)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h


class _Sums:
    """Hashes of any run of a sequence, from its running sums."""

    def __init__(self, values: np.ndarray, base: int):
        n = len(values) + 1
        self.back = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, pow(base, -1, 1 << 64), np.uint64)])
        powers = np.cumprod(np.r_[np.uint64(1), np.full(n - 2, base, np.uint64)]) if n > 1 else values
        self.sums = np.r_[np.uint64(0), np.cumsum(values * powers)]

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[begin]) * self.back[begin])


def _hash_piece(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of every word."""
    codes = np.frombuffer(data, np.uint8)
    space = np.r_[True, _SPACE[codes], True]
    edges = np.flatnonzero(space[1:] != space[:-1])
    begin, end = edges[::2], edges[1::2]
    return _Sums(_CODES[codes], _BASES[0]).of(begin, end), begin


def word_hashes(text: bytes) -> np.ndarray:
    """Hashes of the words of one text of any length."""
    parts, at = [], 0
    while at < len(text):
        cut = re.compile(rb"\s").search(text, at + _PIECE)
        end = cut.start() if cut else len(text)
        parts.append(_hash_piece(text[at:end])[0])
        at = end
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def _together(texts: list[bytes]):
    """Groups of texts with the hashes of their words and where each text begins."""
    at = 0
    while at < len(texts):
        size, end = 0, at
        while end < len(texts) and (end == at or size + len(texts[end]) < _PIECE):
            size += len(texts[end]) + 1
            end += 1
        if end == at + 1:
            hashes = word_hashes(texts[at])
            yield at, hashes, np.array([0, len(hashes)])
        else:
            hashes, places = _hash_piece(b" ".join(texts[at:end]))
            begins = np.cumsum([0, *(len(t) + 1 for t in texts[at:end])])
            yield at, hashes, np.searchsorted(places, begins)
        at = end


def _edges(batches):
    """For each document the chosen edges, with what surrounds them and the
    windows that chose them."""
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        for first, words, begins in _together(texts):
            if len(words) < WINDOW:
                continue
            sums = _Sums(words, _BASES[1])
            at = np.arange(len(words) - K + 1)
            edges = sums.of(at, at + K)
            starts = np.arange(len(words) - WINDOW + 1)
            which = np.searchsorted(begins, starts, side="right") - 1
            inside = starts + WINDOW <= begins[which + 1]
            chosen = starts + np.lib.stride_tricks.sliding_window_view(edges, WINDOW - K + 1).argmin(axis=1)
            starts, which, chosen = starts[inside], which[inside], chosen[inside]
            if not len(starts):
                continue
            new = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (which[1:] != which[:-1])])
            count = np.diff(np.r_[new, len(starts)])
            starts, which, chosen = starts[new], which[new], chosen[new]
            low = np.maximum(chosen - (WINDOW - K), begins[which])
            high = np.minimum(chosen + WINDOW, begins[which + 1])
            around = sums.of(low, high) ^ _mixed(((chosen - low) << 8 | (high - chosen)).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(first + which)),
                    pa.array(edges[chosen].view(np.int64)),
                    pa.array(around.view(np.int64)),
                    pa.array((starts - begins[which]).astype(np.int64)),
                    pa.array(count.astype(np.int32)),
                ],
                ["doc_id", "edge", "around", "start", "n"],
            )


def _windows(batches):
    """Two hashes of each window that begins in the given ranges."""
    for batch in batches:
        for i, (text, ranges) in enumerate(zip(batch.column(1).cast(pa.binary()), batch.column(2))):
            words = word_hashes(text.as_py())
            begin, n = (ranges.values.field(k).to_numpy() for k in range(2))
            at = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
            at = at[at + WINDOW <= len(words)]
            hashes = [pa.array(_Sums(words, b).of(at, at + WINDOW).view(np.int64)) for b in _BASES]
            names = batch.column(0).take(pa.array(np.full(len(at), i)))
            yield pa.RecordBatch.from_arrays([names, *hashes, pa.array(at)], ["doc_id", "h1", "h2", "start"])


def _kept(batches):
    """Texts without the words that the given windows cover."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part, rows = batch.slice(at, 500), []
            for text, ranges in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2)):
                words = (text or b"").split()
                total = len(words)
                if ranges.is_valid:
                    begin, n = (ranges.values.field(k).to_numpy() for k in range(2))
                    change = np.zeros(total + 1, np.int64)
                    np.add.at(change, np.minimum(begin, total), 1)
                    np.add.at(change, np.minimum(begin + n + WINDOW - 1, total), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                rows.append((b" ".join(words), total, total - len(words)))
            texts, totals, removed = zip(*rows)
            columns = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, text, n_words, n_removed`` of every document: its words joined by
    single spaces, without those that a repeated window covers.

    A window is ``WINDOW`` words in a row; it is repeated if the same words in a
    row also occur in a document with a smaller id. Words are what ASCII white
    space separates, unchanged. Windows are judged on the input.

    A NULL text has no words. Documents without an id stay whole and are no
    source. Rows that share an id are one document: they are no repeats of each
    other, and what is removed from one is removed from all.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    named = texts.where("doc_id is not null and text is not null")
    edges = written(
        named.mapInArrow(_edges, f"doc_id {kind}, edge bigint, around bigint, start bigint, n int"), "text-edges"
    )
    sources = edges.groupBy("edge").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("around") != F.max("around")).alias("parts")
    )
    paths = written(sources.where("first < last").select("edge", "first", "parts"), "text-paths")
    shared = written(
        edges.drop("around").join(paths, "edge").where("parts or doc_id > first").select("doc_id", "parts", "start", "n"),
        "shared-edges",
    )
    ranges = F.collect_list(F.struct("start", "n")).alias("ranges")
    parting = named.join(shared.where("parts").groupBy("doc_id").agg(ranges), "doc_id")
    windows = written(
        parting.select("doc_id", "text", "ranges").mapInArrow(_windows, f"doc_id {kind}, h1 bigint, h2 bigint, start bigint"),
        "text-windows",
    )
    firsts = windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = written(firsts.where("first < last").select("h1", "h2", "first"), "first-windows")
    single = windows.join(firsts, ["h1", "h2"]).where("doc_id > first").select("doc_id", "start", F.lit(1).alias("n"))
    covered = single.unionByName(shared.where("not parts").drop("parts")).groupBy("doc_id").agg(ranges)
    return (
        texts.join(covered, "doc_id", "left")
        .select("doc_id", "text", "ranges")
        .mapInArrow(_kept, f"doc_id {kind}, text string, n_words bigint, n_removed bigint")
    )
