"""Documents ranked by the words they share with each of many questions.

A document is a vector of impacts, one for each of its terms; a question is a
vector of term weights; the score is their inner product. Every task orders its
document vectors by length and searches them in buckets of similar length. A bucket is skipped
if even its longest vector, lying in the question's direction, would miss the
question's least wanted score (Cauchy-Schwarz). Inside a bucket each term has a
largest impact; these bounds tell which terms a document must have, and which
partial scores can still suffice. What survives is scored exactly in integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import written

#: vectors of one bucket
BUCKET = 4096
#: bytes of question text searched at once, about
ITEM_BYTES = 8_000_000
#: every ASCII character that is no letter or digit separates terms; letters become small
_SEPARATED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_SEPARATED).split()


class Questions:
    """Questions as vectors over their common vocabulary."""

    def __init__(self, texts: list[bytes | None]):
        self.vocabulary: dict[bytes, int] = {}
        self.counts = []
        for text in texts:
            found = Counter(self.vocabulary.setdefault(t, len(self.vocabulary)) for t in _terms(text))
            self.counts.append((np.array(list(found), np.int64), np.array(list(found.values()), np.int64)))

    def weigh(self, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The terms of each question with their weights, repeats included."""
        return [(terms, weights[terms] * times) for terms, times in self.counts]


def term_vectors(docs: DataFrame, vocabulary) -> DataFrame:
    """``doc_id, n, terms, tfs``: a document's number of terms, and how often each
    term of the (broadcast) ``vocabulary`` occurs in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value.get
        for batch in batches:
            sizes, ends, terms, tfs = [], [0], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                words = _terms(text)
                found = Counter(map(number, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.extend(found)
                tfs.extend(found.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (terms, tfs)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "tfs"]
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, tfs array<int>")


def _impact(tf, m):
    """A term's share in the score: grows with its count, less in long documents."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class Bucket:
    """Document vectors of similar length."""

    def __init__(self, ids: np.ndarray, m: np.ndarray, ends: np.ndarray, terms: np.ndarray, tfs: np.ndarray, size: int):
        self.ids, self.ends, self.terms = ids, ends, terms
        rows = np.repeat(np.arange(len(ids)), np.diff(ends))
        self.impacts = _impact(tfs.astype(np.int64), m[rows])
        self.length = math.sqrt(np.bincount(rows, self.impacts.astype(float) ** 2).max()) * (1 + 1e-9)
        order = np.argsort(terms, kind="stable")
        self.rows, self.by_term = rows[order], self.impacts[order]
        self.begins = np.searchsorted(terms[order], np.arange(size + 1))
        self.top = np.zeros(size, np.int64)
        np.maximum.at(self.top, terms, self.impacts)

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score at least ``least`` (above 0), and their scores."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if math.sqrt((weights.astype(float) ** 2).sum()) * self.length < least:
            return none
        bounds = weights * self.top[terms]
        order = np.argsort(-bounds, kind="stable")
        beyond = bounds.sum() - np.cumsum(bounds[order])  # what the terms after each can still add
        needed = int(np.argmax(beyond < least)) + 1
        if bounds.sum() < least:
            return none
        partial = np.zeros(len(self.ids), np.int64)
        for i in order[:needed]:
            a, b = self.begins[terms[i]], self.begins[terms[i] + 1]
            partial[self.rows[a:b]] += weights[i] * self.by_term[a:b]
        rows = np.flatnonzero((partial > 0) & (partial + beyond[needed - 1] >= least))
        if not len(rows):
            return none
        weight = np.zeros(len(self.top), np.int64)
        weight[terms] = weights
        sizes = self.ends[rows + 1] - self.ends[rows]
        firsts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) - np.repeat(firsts - self.ends[rows], sizes)
        scores = np.add.reduceat(weight[self.terms[at]] * self.impacts[at], firsts)
        good = scores >= least
        return rows[good], scores[good]


def _search(vectors: DataFrame, questions, k: int) -> DataFrame:
    """``item, doc_id, score``: the ``k`` best documents of each partition for each
    question. ``questions`` is a broadcast list of ``(terms, weights, least score)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, size = questions.value
        least = [low for _, _, low in asked]
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in asked]
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                part = batch.slice(at, BUCKET)
                ids, m = (part.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
                ends = part.column(2).offsets.to_numpy().astype(np.int64)
                terms, tfs = (part.column(c).flatten().to_numpy() for c in (2, 3))
                bucket = Bucket(ids, m, ends - ends[0], terms, tfs, size)
                for i, (words, weights, _) in enumerate(asked):
                    if not len(words):
                        continue
                    rows, scores = bucket.search(words, weights, least[i])
                    if len(rows):
                        found, points = np.concatenate((best[i][0], ids[rows])), np.concatenate((best[i][1], scores))
                        order = np.lexsort((found, -points))[:k]
                        best[i] = found[order], points[order]
                        if len(order) == k:
                            least[i] = max(least[i], int(points[order[-1]]))
        items = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        if len(items):
            ids, scores = (np.concatenate(c) for c in zip(*best))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (items, ids, scores)], ["item", "doc_id", "score"])

    return vectors.select("doc_id", "m", "terms", "tfs").mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _length(terms: Column, m: Column) -> Column:
    """Length of a vector of impacts."""
    return F.sqrt(F.aggregate(terms, F.lit(0.0), lambda s, tf: s + F.pow(1e9 * tf / (1000 * tf + 8 * m), 2.0)))


def rank_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``k`` best documents of each item.

    Terms are the longest stretches of letters, digits and characters beyond
    ASCII, with A-Z made small. Rare terms weigh more; repetitions of a term in a
    document count less and less, and less in long documents. Equal scores rank
    by ``doc_id``, an integer; only scores above 0 are listed. NULL texts have no
    terms. Repeated rows of ``docs`` rank side by side, rows of ``items`` that are
    equal in id and text count once, and an id with several texts has a ranking
    for each. Empty tables give no rows. Items are searched in blocks of about
    ``ITEM_BYTES``, each against all documents.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks, out = int(size) // ITEM_BYTES + 1, None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        asked = written(some, "questions").toArrow()
        found = _rank_block(asked, docs, k)
        out = found if out is None else out.unionAll(found)
    return out


def _rank_block(asked: pa.Table, docs: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    questions = Questions(asked.column("text").cast(pa.binary()).to_pylist())
    size = len(questions.vocabulary)
    vectors = written(term_vectors(docs, spark.sparkContext.broadcast(questions.vocabulary)), "term-vectors")
    n_docs, n_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(size, np.int64)
    for term, n in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():  # the vocabulary
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    asked_for = questions.weigh(weights)

    m = F.lit(25) + F.expr(f"(75 * n * {n_docs}L) div {max(n_terms, 1)}L")
    placed = vectors.where(F.size("terms") > 0).withColumn("m", m)
    placed = placed.withColumn("length", _length(F.col("tfs"), F.col("m")))
    first = placed.orderBy(F.desc("length")).limit(BUCKET)
    known = _ranked(_search(first, spark.sparkContext.broadcast(([(*q, 1) for q in asked_for], size)), k), k)
    least = dict(known.where(F.col("rank") == k).select("item", "score").collect())
    bounded = spark.sparkContext.broadcast(([(*q, least.get(i, 1)) for i, q in enumerate(asked_for)], size))
    best = _ranked(_search(placed.sortWithinPartitions(F.desc("length")), bounded, k), k)
    names = spark.createDataFrame(
        pa.table({"item": np.arange(len(asked)), "item_id": asked.column("item_id")})
    )
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
