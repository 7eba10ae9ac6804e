"""Toxicity of documents by a weighted finite-state pattern grammar.

Text is read clause by clause. The lexicon turns each word into a symbol, such as an
insult, a threatening verb, a person addressed or a negation. Small transducers read
the symbols one after another and are composed into a single machine before any text
is seen:

* negation marks what follows it for a few words;
* reported speech marks the rest of its clause;
* the threat machine passes on a threat once an intent, a violent verb and a person
  addressed have come, the verb after the intent;
* the address machine remembers whether somebody is addressed.

What the machine puts out carries weights: a marked insult counts less, one that
addresses somebody more. A document's score rises with the weight of its matched
clauses for its length, so that one rude word in a novel does not make it toxic.

The lexicon has lists of common words; further insults are learned from labelled
documents. A learned word alone is not enough: it takes an address, or more of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.staging import written

#: labelled documents used for learning, at most
LABELLED_ROWS = 10_000
#: learned insults, at most
LEARNED_TERMS = 2_000
#: weight of a learned insult; listed ones have 1
LEARNED = 0.5
#: lengths of the word beginnings that are tried as insults, and in how many words one occurs at least
_BEGINNINGS, _WORDS_EACH = range(5, 9), 5

INSULTS = "idiot idiots stupid moron morons loser losers scum dummkopf arschloch imbécile imbéciles connard estúpido estúpida imbécil gilipollas"
THREATS = "kill hurt destroy beat töten umbringen schlagen verletzen tuer frapper détruire matar golpear destruir"
INTENTS = "will i'll we'll gonna going werde werden vais allons voy vamos"
TARGETS = "you your u du tu vous tú usted ustedes"
OBJECTS = "dich dir euch te toi ti"
NEGATIONS = "not never no don't isn't aren't won't nicht nie kein keine pas jamais nunca jamás"
REPORTS = "said says wrote called calls quote quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"

#: Least hashes kept of a text's word pairs, and how many of them make one band:
#: texts that share a band are compared, and are near copies if ALIKE of all agree.
MINIMA, BAND, ALIKE = 64, 4, 0.8

_CLAUSE = re.compile(r"[^.!?;\n]+")
_WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)?|[\"“”«»„]")

#: One step of a transducer: ``(state, symbol) -> (next state, symbol put out)``.
Step = Callable[[int, str], tuple[int, str]]

SYMBOLS = INSULT, THREAT, INTENT, TARGET, OBJECT, NEGATION, REPORT, OTHER = (
    "insult", "threat", "intent", "target", "object", "negation", "report", "other"
)
#: words that a negation reaches
SCOPE = 4


def _negation(state: int, symbol: str) -> tuple[int, str]:
    if symbol == NEGATION:
        return SCOPE, symbol
    marked = f"negated {symbol}" if state and symbol in (INSULT, THREAT) else symbol
    return max(0, state - 1), marked


def _report(state: int, symbol: str) -> tuple[int, str]:
    marked = f"reported {symbol}" if state and symbol.endswith((INSULT, THREAT)) else symbol
    return int(state or symbol == REPORT), marked


def _threat(state: int, symbol: str) -> tuple[int, str]:
    """States add 1 for an intent, 2 for a person addressed and 4 for a plain verb after
    the intent. Words that can be a subject address somebody only after the intent."""
    state |= {INTENT: 1, OBJECT: 2, TARGET: 2 * (state & 1), THREAT: 4 * (state & 1)}.get(symbol, 0)
    if state == 7:
        return 0, "threatened"
    return state, OTHER if symbol == THREAT else symbol


def _address(state: int, symbol: str) -> tuple[int, str]:
    return int(state or symbol in (TARGET, OBJECT, "threatened")), symbol


def composed(steps: tuple[Step, ...], symbols: tuple[str, ...] = SYMBOLS) -> dict[tuple, dict[str, tuple]]:
    """The machine that feeds each transducer with what the one before puts out:
    for each reachable state the next state and the output of every symbol."""
    start = (0,) * len(steps)
    table, waiting = {}, [start]
    while waiting:
        state = waiting.pop()
        if state in table:
            continue
        table[state] = {}
        for symbol in symbols:
            out, following = symbol, []
            for step, part in zip(steps, state):
                part, out = step(part, out)
                following.append(part)
            table[state][symbol] = tuple(following), out
            waiting.append(tuple(following))
    return table


class Grammar:
    """The composed machine with a lexicon. ``insults`` are learned words, and word
    beginnings that end in ``*``, with their weights."""

    WEIGHTS = {INSULT: 1.0, "threatened": 1.0, "negated insult": 0.3, "reported insult": 0.3, "reported negated insult": 0.1}
    ADDRESSED = 1.5

    def __init__(self, insults: dict[str, float], steps: tuple[Step, ...] = (_negation, _report, _threat, _address)):
        self.machine = composed(steps)
        self.start = (0,) * len(steps)
        self.words = {w: v for w, v in insults.items() if not w.endswith("*")} | {w: 1.0 for w in INSULTS.split()}
        self.beginnings = {w[:-1]: v for w, v in insults.items() if w.endswith("*")}
        lists = ((THREAT, THREATS), (INTENT, INTENTS), (TARGET, TARGETS), (OBJECT, OBJECTS), (NEGATION, NEGATIONS), (REPORT, REPORTS))
        self.symbols = {w: s for s, words in lists for w in words.split()} | dict.fromkeys("\"“”«»„", REPORT)
        self.finder = ahocorasick.Automaton()
        for word in (*self.words, *self.beginnings, *THREATS.split()):
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def insult(self, word: str) -> float:
        """The weight of a word as an insult, 0 for none."""
        if word in self.words:
            return self.words[word]
        return next((self.beginnings[word[:n]] for n in reversed(_BEGINNINGS) if word[:n] in self.beginnings), 0.0)

    def clause(self, text: str) -> float:
        """Weight of the patterns that one clause, in small letters, matches."""
        state, insults, threats = self.start, 0.0, 0.0
        for word in _WORD.findall(text):
            weight = self.insult(word)
            state, out = self.machine[state][INSULT if weight else self.symbols.get(word, OTHER)]
            if weight:
                insults += weight * self.WEIGHTS.get(out, 0.0)
            elif out == "threatened":
                threats += self.WEIGHTS[out]
        return insults * (self.ADDRESSED if state[-1] else 1.0) + threats

    def score(self, text: str | None) -> float:
        """From 0 to 1; one half where the matched clauses weigh half as much as the
        text has hundreds of words, and one more."""
        text = (text or "").lower()
        starts = [end - n + 1 for end, n in self.finder.iter(text)]
        starts = sorted({s for s in starts if not s or not text[s - 1].isalpha()})
        total, at = 0.0, 0
        for clause in _CLAUSE.finditer(text) if starts else ():
            if starts[at] < clause.end():
                total += self.clause(clause.group())
                while at < len(starts) and starts[at] < clause.end():
                    at += 1
                if at == len(starts):
                    break
        return total / (total + 0.5 * (1 + len(text.split()) / 100))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each word occurs."""
    for batch in batches:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen[toxic].update({w for w in _WORD.findall((text or "").lower()) if len(w) > 2})
        terms = [*(seen[0].keys() | seen[1].keys())]
        columns = [[s[t] for t in terms] for s in seen]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["term", "other", "toxic"])


def _learned(rows: DataFrame, toxic: int, other: int) -> dict[str, float]:
    """Words, and beginnings shared by several words, that are surely more often in
    toxic documents than in others: even the lower bound of their share, three
    standard errors down, is well above a half and above the share of such documents."""
    share = (F.col("toxic") + 0.5) / (F.col("toxic") + F.col("other") + 1)
    surely = share - 3 * F.sqrt(share * (1 - share) / (F.col("toxic") + F.col("other") + 1))
    wanted = surely > 0.5 + 0.5 * toxic / (toxic + other)
    words = rows.select("text", "toxic").mapInArrow(_terms, "term string, other bigint, toxic bigint")
    words = written(words.groupBy("term").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")), "words-by-label")
    cuts = F.array(*[F.when(F.length("term") > n, F.substring("term", 1, n)) for n in _BEGINNINGS])
    parts = words.where(~wanted | (F.length("term") > _BEGINNINGS[0])).select(F.explode(cuts).alias("part"), "other", "toxic").where("part is not null")
    beginnings = parts.groupBy("part").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"), F.max("toxic").alias("most"), F.count(F.lit(1)).alias("n")
    ).where((F.col("n") >= _WORDS_EACH) & (2 * F.col("most") <= F.col("toxic")))
    found = words.where(wanted).select("term", "toxic").unionAll(
        beginnings.where(wanted).select(F.concat("part", F.lit("*")), "toxic")
    )
    best = [r["term"] for r in found.orderBy(F.desc("toxic"), "term").limit(LEARNED_TERMS).collect()]
    return dict.fromkeys(best, LEARNED)


def _sketch(text: str) -> np.ndarray:
    """The least word pair of a text under each of ``MINIMA`` hash functions."""
    words = text.encode().lower().split() or [b""]
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] if len(words) > 1 else hashes
    factors = np.random.default_rng(MINIMA).integers(0, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
    return np.array([(pairs * f).min() for f in factors]).view(np.int64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = pa.array([_sketch(t) for t in batch.column(0).to_pylist()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns, sketches], ["text", "toxic", "row", "sketch"])


def _without_copies(rows: DataFrame) -> DataFrame:
    """``text, toxic`` rows without those that are near copies of another one with
    the same label. Of near copies the one with the least hash always stays."""
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    texts = rows.distinct().withColumn("row", F.xxhash64("text")).repartition(tasks, "row")
    texts = written(texts.mapInArrow(_sketched, "text string, toxic int, row bigint, sketch array<bigint>"), "labelled-texts")
    keys = F.array(*[F.xxhash64(F.lit(at), F.slice("sketch", at + 1, BAND)) for at in range(0, MINIMA, BAND)])
    bands = texts.select("toxic", "row", "sketch", F.explode(keys).alias("band"))
    first = bands.groupBy("toxic", "band").agg(F.min(F.struct("row", "sketch")).alias("first"), F.count(F.lit(1)).alias("n"))
    first = first.where("n > 1").drop("n")
    agree = F.size(F.filter(F.zip_with("sketch", "first.sketch", lambda a, b: a == b), lambda same: same))
    copies = bands.join(F.broadcast(first), ["toxic", "band"]).where(F.col("row") > F.col("first.row")).where(agree >= ALIKE * MINIMA)
    copies = written(copies.select("toxic", "row").distinct(), "labelled-copies")
    return texts.join(F.broadcast(copies), ["toxic", "row"], "left_anti").select("text", "toxic")


def learn(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Insults with their weights from ``doc_id, text`` and ``doc_id, toxic`` rows.

    At most ``LABELLED_ROWS`` labels are used, picked by a hash of the id; rows
    without a label are left out. Of near copies with the same label one is used, so
    that a text copied often does not count often. Nothing is learned if one of the
    two labels is missing.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(LABELLED_ROWS)
    rows = docs.join(F.broadcast(known), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    picked = _without_copies(rows)
    counts = {r["toxic"]: r["count"] for r in picked.groupBy("toxic").count().collect()}
    return _learned(picked, counts[1], counts[0]) if len(counts) == 2 else {}


def score(docs: DataFrame, insults: dict[str, float], text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with ``name``, from 0 to 1; a half and more means toxic.

    NULL and empty texts, and texts that match nothing, have score 0. An input
    column called ``name`` is replaced. An empty table stays empty.
    """

    @F.pandas_udf("double")
    def toxic(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = Grammar(insults)
        for texts in parts:
            yield pd.Series([grammar.score(t) for t in texts], dtype="float64")

    return docs.withColumn(name, toxic(F.col(text_col)))
