"""Language of a text by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes with the counts
of the bytes that followed. A byte that a context has not seen costs an escape
to the next shorter context. The counts are frozen after learning, and a text
is of the language that gives it the shortest code. Contexts begin at white
space, so a word always costs the same and is worked out once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
#: Labelled documents per language that are learned from, about.
LABELLED_ROWS = 1_000
#: Words whose costs a worker keeps.
MAX_WORDS = 500_000
UNKNOWN = "und"


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the words and of the space after them, with the four bytes
    before it, as one integer each; and the number of bytes of each word."""
    data = np.frombuffer(b"".join([b"\0\0\0 " + w + b" " for w in words]), np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths + ORDER)
    at = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
    return sum(data[at - k] << 8 * k for k in range(ORDER + 1)), lengths


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words.setdefault(lang, Counter()).update(_words(text))
        for lang, seen in words.items():
            if seen:
                grams, lengths = _grams([*seen])
                times = np.repeat(np.fromiter(seen.values(), np.int64, len(seen)), lengths)
                keys, which = np.unique(grams, return_inverse=True)
                counts = np.bincount(which, times).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys), pa.array(counts)], ["lang", "gram", "n"])


class ContextTrees:
    """Frozen statistics of all languages, as tables of code lengths.

    For each context length there are the log-probabilities of the bytes seen in
    a context and the log-probability of an escape from it, by language."""

    def __init__(self, langs: list[str], which: np.ndarray, grams: np.ndarray, counts: np.ndarray):
        self.langs, width = langs, len(langs)
        self.seen: list[tuple[np.ndarray, np.ndarray]] = []
        self.escapes: list[tuple[np.ndarray, np.ndarray]] = []
        for order in range(ORDER + 1):
            keys, at = np.unique(grams & (1 << 8 * (order + 1)) - 1, return_inverse=True)
            n = np.zeros((len(keys), width))
            np.add.at(n, (at, which), counts)
            contexts, context = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
            np.add.at(total, context, n)
            np.add.at(kinds, context, n > 0)
            escape = np.log(np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0))
            shorter = self._cost(keys, order - 1)
            known = np.log(np.maximum(n, 1) / np.maximum(total + kinds, 1)[context])
            self.seen.append((keys, np.where(n > 0, known, escape[context] + shorter)))
            self.escapes.append((contexts, escape))

    def _cost(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Log-probability of each gram's last byte after at most ``order`` bytes."""
        if order < 0:
            return np.full((len(grams), len(self.langs)), -np.log(256))
        grams = grams & (1 << 8 * (order + 1)) - 1
        keys, values = self.seen[order]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out, miss = values[at], np.flatnonzero(keys[at] != grams)
        if len(miss):
            contexts, escape = self.escapes[order]
            context = grams[miss] >> 8
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            out[miss] = np.where((contexts[at] == context)[:, None], escape[at], 0) + self._cost(grams[miss], order - 1)
        return out

    def costs(self, words: list[bytes]) -> np.ndarray:
        """Log-probability of each word in each language."""
        grams, lengths = _grams(words)
        return np.add.reduceat(self._cost(grams, ORDER), np.cumsum(lengths) - lengths)


def learn(labelled: DataFrame) -> ContextTrees | None:
    """Context trees from ``doc_id, text, lang`` rows; rows without a language are
    left out. Documents are picked by a hash of the id, about ``LABELLED_ROWS``
    per language, and read whole. None if there is no language to learn."""
    known = labelled.where("lang is not null")
    shares = known.groupBy("lang").agg((F.lit(float(LABELLED_ROWS)) / F.count(F.lit(1))).alias("share"))
    picked = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    counts = picked.select("lang", "text").mapInArrow(_counted, "lang string, gram bigint, n bigint")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not len(table):
        return None
    names = table.column("lang").to_pylist()
    langs = sorted(set(names))
    which = np.searchsorted(np.array(langs), np.array(names))
    return ContextTrees(langs, which, table.column("gram").to_numpy(), table.column("n").to_numpy())


def predict(docs: DataFrame, trees: ContextTrees | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every document, by its whole text.

    ``score`` is the language's share of the probability that all languages
    give the text. Texts that are NULL or have no letter are ``und`` with score
    0; so is everything if no language was learned. Ties go to the first
    language by name.
    """
    @F.pandas_udf("lang string, score double")
    def guess(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index: dict[bytes, int] = {}
        table = np.empty((MAX_WORDS, len(trees.langs) if trees else 0))
        for texts in parts:
            names, scores = [], []
            for at in range(0, len(texts), 500):
                some = texts.iloc[at : at + 500]
                split = [_words(t) if trees and t and any(map(str.isalpha, t)) else [] for t in some]
                new = list(set().union(*split).difference(index))
                if len(index) + len(new) > MAX_WORDS:
                    index.clear()
                    new = list(set().union(*split))
                    table = table if len(new) <= len(table) else np.empty((len(new), table.shape[1]))
                for k in range(0, len(new), 20_000):
                    table[len(index) + k : len(index) + k + len(new[k : k + 20_000])] = trees.costs(new[k : k + 20_000])
                index.update(zip(new, range(len(index), len(index) + len(new))))
                for words in split:
                    if not words:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    total = table[np.fromiter(map(index.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(total.argmax())
                    names.append(trees.langs[best])
                    scores.append(float(1 / np.exp(total - total[best]).sum()))
            yield pd.DataFrame({"lang": names, "score": scores})

    out = docs.select(F.col(id_col).alias("doc_id"), guess(F.col(text_col)).alias("g"))
    return out.select("doc_id", F.col("g.lang").alias("lang_pred"), F.col("g.score").alias("score"))
