"""Probability of texts by context mixing.

A text is a row of words, each a code of bits: common words have a code of
their own, shorter for more common ones, and all others share one code and are
then spelled out. Every bit is predicted from hashed contexts that reach across
words: the language the text has shown so far, the word before, the two words
before. Spellings are predicted bit by bit too, from the bytes before.

The predictors' odds are combined by logistic mixing, with a set of weights for
each gate: how often the corpus has the two longest contexts. The weights are
refined online over all training text, each task going on from what its texts
taught it, and the tasks' weights are then averaged by what they rest on. A bit
that the weights learn from is left out of the counts it is predicted by, or
rare contexts would seem surer than they are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import written
from tidemark.llm.words import words_of

#: Slots of the hashed table of each context, for words' codes and for spellings.
CODE_SLOTS, SPELLING_SLOTS = 1 << 20, 1 << 19
#: Lengths in bytes of the contexts that spellings are predicted from.
ORDERS = (1, 2, 3, 5)
#: Contexts of a word: the language so far, one word before, two words before.
REACH = 3
#: Words with a code of their own, the most common ones; and how often they occur at least.
COMMON_WORDS, COMMON_TIMES = 100_000, 5
#: Languages with counts of their own, the most common ones.
LANGUAGES = 8
#: Counts of words by text part that a worker holds before it adds them up and passes them on.
_HELD = 2_000_000
#: Steps of how well a context is known, and counts that a worker passes on in one row.
_STEPS, _BLOCK = 6, 1 << 14
#: Words whose bits are predicted at once; few, so that their arrays stay in the processor's cache.
_AT_ONCE = 4_000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint32(0x85EBCA6B)


def _folded(context: np.ndarray) -> np.ndarray:
    return (context ^ (context >> np.uint64(29)) ^ (context >> np.uint64(47))).astype(np.uint32)


def _node(node: np.ndarray) -> np.ndarray:
    """A code's bits so far, to be added to a context times ``_MIX``."""
    return node.astype(np.uint32) * np.uint32(0x9E3779B1) * _MIX


def _place(table: np.ndarray, hashed: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Where ``table`` counts these bits: zeros and ones of a slot lie side by side."""
    at = hashed >> np.uint32(32 - (len(table) // 2).bit_length())
    at |= np.uint32(1)
    at -= np.uint32(1)
    at += ones
    return at.astype(np.intp)


class BitMixer:
    """Logistic mixing of bit predictors over hashed contexts.

    ``counts`` has the zeros and ones that followed each slot, by context.
    """

    def __init__(self, counts: np.ndarray, weights: np.ndarray | None = None):
        self.counts, size = counts, len(counts)
        self.weights = np.full((size, _STEPS**2), 1 / size, np.float32) if weights is None else weights.astype(np.float32)
        self.trust = np.tile(np.eye(size) * 10, (_STEPS**2, 1, 1))
        self.tables = None

    def __reduce__(self):
        """Travels to the workers compressed, as most counts are small."""
        return _unpacked, (zlib.compress(self.counts.tobytes(), 1), len(self.counts), self.weights)

    def _known(self, left_out: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each place of the counts, the log-odds of its bit and the step of
        how well its context is known. Made once, as there are more bits than places."""
        if self.tables is None or self.tables[0] != left_out:
            tables = []
            for table in self.counts:
                odds, steps = np.empty(len(table), np.float32), np.empty(len(table), np.uint8)
                for at in range(0, len(table), _BLOCK):
                    block = table[at : at + _BLOCK]
                    right = np.maximum(block - np.float32(left_out), 0)
                    wrong = block.reshape(-1, 2)[:, ::-1].ravel()
                    # the exponents of floating-point numbers are their logarithms, rounded down
                    steps[at : at + _BLOCK] = np.minimum(((right + wrong + np.float32(1)).view(np.int32) >> 23) - 127, _STEPS - 1)
                    odds[at : at + _BLOCK] = np.log((right + np.float32(0.2)) / (wrong + np.float32(0.2)))
                tables.append((odds, steps))
            self.tables = left_out, tables
        return self.tables[1]

    def _odds(self, ones: np.ndarray, hashed: list[np.ndarray], left_out: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Each predictor's log-odds for what the bit is, the gates, and the mixed log-odds."""
        tables = self._known(left_out)
        places = [_place(table, s, ones) for table, s in zip(self.counts, hashed)]
        odds = [x.take(at) for (x, _), at in zip(tables, places)]
        steps = [step.take(at) for (_, step), at in zip(tables[-2:], places[-2:])]
        gate = (steps[1] * np.uint8(_STEPS) + steps[0]).astype(np.intp)
        return odds, gate, sum(x * w[gate] for x, w in zip(odds, self.weights))

    def learn(self, ones: np.ndarray, hashed: list[np.ndarray]) -> None:
        """Refine the weights by some bits that are part of the counts."""
        odds, gate, mixed = self._odds(ones, hashed, 1)
        error = 1 / (1 + np.exp(np.clip(mixed, -30, 30)))
        slope = np.empty((_STEPS**2, len(odds), 1))
        for i, x in enumerate(odds):
            pull = error * x
            slope[:, i, 0] = np.bincount(gate, pull, len(slope))
            for j in range(i + 1):
                self.trust[:, i, j] += np.bincount(gate, pull * odds[j], len(slope))
                self.trust[:, j, i] = self.trust[:, i, j]
        self.weights = self.weights + np.linalg.solve(self.trust, slope)[:, :, 0].T.astype(np.float32)

    def cost(self, ones: np.ndarray, hashed: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each bit."""
        mixed = self._odds(ones, hashed, 0)[2]
        return np.minimum(mixed, 0) - np.log1p(np.exp(-np.abs(mixed)))


def _unpacked(counts: bytes, contexts: int, weights: np.ndarray) -> BitMixer:
    return BitMixer(np.frombuffer(zlib.decompress(counts), np.float32).reshape(contexts, -1), weights)


def trained(rows: DataFrame, contexts: int, slots: int, bits) -> BitMixer:
    """A mixer of all ``rows``, whose batches ``bits`` turns into
    ``owner, ones, hashed``. Its size is fixed: ``contexts`` tables of ``slots``."""

    def tally(batches):
        counts = np.zeros((contexts, slots * 2), np.int32)
        for batch in batches:
            for _, ones, hashed in bits(batch):
                for table, s in zip(counts, hashed):
                    np.add.at(table, _place(table, s, ones), np.int32(1))
        blocks = counts.reshape(-1, _BLOCK)
        for at in np.flatnonzero(blocks.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int64()), "counts": [blocks[at].tobytes()]})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        for at, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([at], pa.int64()), "counts": [counts.astype(np.float32).tobytes()]})

    layout = "block bigint, counts binary"
    parts = rows.mapInArrow(tally, layout).repartition("block").mapInArrow(add, layout).toArrow()
    counts = np.zeros((contexts * slots * 2 // _BLOCK, _BLOCK), np.float32)
    for at, block in zip(parts.column("block").to_pylist(), parts.column("counts")):
        counts[at] = np.frombuffer(block.as_py(), np.float32)
    counts = counts.reshape(contexts, slots * 2)

    start = BitMixer(counts)

    def refine(batches):
        mixer = BitMixer(start.counts)
        for batch in batches:
            for _, ones, hashed in bits(batch):
                mixer.learn(ones, hashed)
        found = np.concatenate([mixer.trust, mixer.trust @ mixer.weights.T[:, :, None]], axis=2).ravel()
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(found)), "value": found})

    cells = rows.mapInArrow(refine, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow()
    if not len(cells):
        return start
    found = cells.column("value").to_numpy().reshape(_STEPS**2, contexts, contexts + 1)
    return BitMixer(counts, np.linalg.solve(found[:, :, :-1], found[:, :, -1:])[:, :, 0].T)


def spelled(words: pa.Array):
    """The bits of words and of the space that ends each, by place in the byte."""
    pad = max(ORDERS)
    coded = pc.binary_join_element_wise(b"\0" * pad, words.cast(pa.binary()), b" ", b"")
    ends = np.frombuffer(coded.buffers()[1], np.int32)[coded.offset : coded.offset + len(coded) + 1]
    data = np.frombuffer(coded.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].astype(np.uint64)
    owner = np.repeat(np.arange(len(coded)), np.diff(ends) - pad)
    at = (owner + 1) * pad + np.arange(len(owner))
    contexts, value = [], np.zeros(len(at), np.uint64)
    for k in range(1, pad + 1):
        value = (value + data[at - k] + np.uint64(1)) * _SPREAD
        if k in ORDERS:
            contexts.append(_folded(value) * _MIX)
    byte = data[at].astype(np.uint32)
    for bit in range(8):
        node = _node((byte | np.uint32(256)) >> np.uint32(8 - bit))
        yield owner, byte >> np.uint32(7 - bit) & np.uint32(1), [c + node for c in contexts]


def _spellings(batch):
    for at in range(0, len(batch), _AT_ONCE):
        yield from spelled(batch.column(0).slice(at, _AT_ONCE))


class WordCodes:
    """Codes of the common words, of a text's end and of all other words."""

    def __init__(self, words: list[bytes], times: list[int], ends: int, others: int, leaning: np.ndarray):
        self.words = pa.array(words, pa.binary()).cast(pa.string())
        self.end, self.other = len(words), len(words) + 1
        #: the language that each word tells, or -1
        self.tells = np.append(np.where(leaning.max(axis=1) > np.log(1.5), leaning.argmax(axis=1), -1), [-1, -1]).astype(np.int32)
        self.unknown = leaning.shape[1]
        n = [*times, ends, others]
        least = sum(n) >> 24  # no code is longer than 26 bits
        n = [max(t + 1, least) for t in n]
        self.branches = None
        total, before = sum(n), 0
        self.lengths, self.codes = np.zeros(len(n), np.int64), np.zeros(len(n), np.uint32)
        for i in sorted(range(len(n)), key=lambda i: -n[i]):
            # a word's share of all words, rounded down to a power of two
            length = (-(-total // n[i]) - 1).bit_length()
            self.lengths[i], self.codes[i] = length, (before << length) // total
            before += n[i]

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        """Symbols of all texts one after another, where each text begins, and the
        places of the other words with these words."""
        words, sizes = words_of(texts)
        found = pc.index_in(words, value_set=self.words).fill_null(self.other).to_numpy()
        places = np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)  # each text before has an end
        symbols = np.full(len(words) + len(sizes), self.end, np.int64)
        symbols[places] = found
        others = found == self.other
        return symbols, np.cumsum(sizes + 1) - sizes - 1, places[others], words.filter(pa.array(others))

    def languages(self, symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """At each word the language that the last telling word before it in the text tells."""
        tells, places = self.tells[symbols], np.arange(len(symbols))
        last = np.append(-1, np.maximum.accumulate(np.where(tells >= 0, places, -1))[:-1])
        first = np.repeat(begins, np.diff(np.append(begins, len(symbols))))
        return np.where(last >= first, tells[last], self.unknown)

    def bits(self, symbols: np.ndarray, begins: np.ndarray, languages: np.ndarray):
        """``owner, ones, hashed``, the owner being the symbol's place."""
        start = np.uint64(len(self.codes) + 1)
        before = np.append(start, symbols[:-1].astype(np.uint64))
        before[begins] = start
        earlier = np.append(start, before[:-1])
        earlier[begins] = start
        one = (before + np.uint64(1)) * _SPREAD
        two = (one ^ (one >> np.uint64(31))) + (earlier + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
        contexts = [_folded(c) * _MIX for c in ((languages.astype(np.uint64) + np.uint64(1)) * _SPREAD, one, two * _SPREAD)]
        firsts, all_ones, nodes = self._branches()
        for at in range(0, len(symbols), _AT_ONCE):
            part = symbols[at : at + _AT_ONCE]
            lengths = self.lengths[part]
            owner = np.repeat(np.arange(len(part)), lengths)
            branch = np.repeat(firsts[part] - np.cumsum(lengths) + lengths, lengths) + np.arange(len(owner))
            node = nodes.take(branch)
            yield owner + at, all_ones.take(branch), [c[at : at + _AT_ONCE].take(owner) + node for c in contexts]

    def _branches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each symbol's bits begin in a list of all symbols' bits; these
        bits; and the nodes of the code tree that they leave."""
        if self.branches is None:
            ends = np.cumsum(self.lengths)
            left = (np.repeat(ends, self.lengths) - np.arange(ends[-1])).astype(np.uint32)  # bits to the code's end
            code = np.repeat(self.codes | np.uint32(1) << self.lengths.astype(np.uint32), self.lengths)
            self.branches = ends - self.lengths, code >> (left - np.uint32(1)) & np.uint32(1), _node(code >> left)
        return self.branches


def _give_back() -> None:
    """Return freed memory to the system. Arrow keeps it otherwise, and a worker
    that goes on to other tasks would hold the most that any of them took."""
    pa.default_memory_pool().release_unused()


def _parts(batch):
    """A batch in parts of few texts."""
    for at in range(0, len(batch), 500):
        yield batch.slice(at, 500)
    _give_back()


def _tallied(**columns) -> pa.Table:
    """Distinct rows and, as ``count_all``, how often each occurs."""
    return pa.table(columns).group_by([*columns], use_threads=False).aggregate([([], "count_all")])


def _counts(batches):
    """Words with their counts by language; words kept from learning count 0."""
    held: list[pa.Table] = []

    def rows():
        if held:
            sums = pa.concat_tables(held).group_by(["word", "gate"], use_threads=False).aggregate([("count_all", "sum")])
            held.clear()
            # one language after another: the weights of spellings depend on the words' order
            met = pc.index_in(sums.column("gate"), value_set=sums.column("gate").unique()).to_numpy()
            sums = sums.take(pa.array(np.argsort(met, kind="stable")))
            n = sums.column("count_all_sum").to_numpy() * (sums.column("gate").to_numpy() >= 0)
            yield from pa.table({"word": sums.column("word"), "gate": sums.column("gate"), "n": n}).to_batches(100_000)

    for batch in batches:
        for part in _parts(batch):
            words, sizes = words_of(part.column(0))
            held.append(_tallied(word=words, gate=np.repeat(part.column(1).to_numpy(), sizes)))
            if sum(map(len, held)) > _HELD:
                yield from rows()
    yield from rows()
    _give_back()


def score(docs: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.

    ``docs`` has ``doc_id, text, lang, learn``; the model learns from the rows
    where ``learn`` is true and scores all. Tokens are the words between ASCII
    white space, A-Z in lower case, and one end for each text. ``base_score`` is
    the log10 probability by word counts alone, with 0.1 added to each; ``score``
    is that of the mixed model; ``bits_per_byte`` puts it in relation to the
    text's length. NULL and empty texts are an end alone. With nothing to learn
    from, every bit costs one bit. Rows that share an id are scored as one text.
    """
    learn = F.coalesce(F.col("learn"), F.lit(False))
    common = docs.where(learn & F.col("lang").isNotNull()).groupBy("lang").count().orderBy(F.desc("count"), "lang")
    langs = [r["lang"] for r in common.limit(LANGUAGES).collect()]
    gate = F.when(~learn, -1).otherwise(F.coalesce(F.array_position(F.array(*map(F.lit, langs)).cast("array<string>"), F.col("lang")), F.lit(0)))
    gated = docs.select("text", gate.cast("int").alias("gate"))
    gates = [f"n{g}" for g in range(len(langs) + 1)]
    by_gate = [F.sum(F.when(F.col("gate") == g, F.col("n")).otherwise(0)).alias(name) for g, name in enumerate(gates)]
    vocabulary = written(
        gated.mapInArrow(_counts, "word string, gate int, n bigint").groupBy("word").agg(F.sum("n").alias("n"), *by_gate),
        "vocabulary",
    )
    ends = docs.where(learn).count()
    sums = vocabulary.agg(F.count(F.when(F.col("n") > 0, 1)), F.count(F.when(F.col("n") == 1, 1)), *map(F.sum, gates)).first()
    totals = np.array([s or 0 for s in sums[2:]])
    tokens = int(totals.sum()) + ends
    smooth = tokens + 0.1 * (sums[0] + (ends > 0) + 1)

    frequent = vocabulary.where(F.col("n") >= COMMON_TIMES).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    times = frequent.column("n").to_numpy()
    own = np.column_stack([frequent.column(g).to_numpy() for g in gates]).reshape(-1, len(gates))
    rare = totals - own.sum(axis=0)
    share = times[:, None] / max(1, totals.sum())
    leaning = np.where(totals > 0, np.log(0.9 * own / np.maximum(totals, 1) / np.maximum(share, 1e-300) + 0.1), -50.0)
    codes = WordCodes([w.encode() for w in frequent.column("word").to_pylist()], times.tolist(), ends, int(rare.sum()), leaning)
    plain = np.log10((np.append(times, [ends, 0]) + 0.1) / smooth)
    plain[codes.other] = 0

    def coded(batch):
        for part in _parts(batch):
            symbols, begins, *_ = codes.read(part.column(0))
            yield from codes.bits(symbols, begins, codes.languages(symbols, begins))

    words = trained(docs.where(learn).select("text"), REACH, CODE_SLOTS, coded)
    spelling = trained(vocabulary.where("n > 0").select("word"), len(ORDERS), SPELLING_SLOTS, _spellings)

    # Other words: by their counts in the text's language, or, as often as such words have been new, by spelling.
    novel = min(0.999, max(1e-3, sums[1] / max(1, rare.sum()))) if rare.sum() else 1.0
    fields = "word string, base double, known double, costs array<double>"

    def priced(batches):
        for batch in batches:
            for at in range(0, len(batch), _AT_ONCE):
                part = batch.slice(at, _AT_ONCE)
                n = np.column_stack([part.column(g).to_numpy() for g in gates])
                every, bits = n.sum(axis=1), np.zeros(len(part))
                for owner, ones, hashed in spelled(part.column("word")):
                    bits += np.bincount(owner, spelling.cost(ones, hashed), len(part))
                overall = (every / max(1, rare.sum()))[:, None]
                counted = np.where(rare > 0, 0.9 * n / np.maximum(rare, 1) + 0.1 * overall, overall)
                counted = np.log((1 - novel) * np.column_stack([counted, overall]) + 1e-300)
                costs = np.logaddexp(counted, np.log(novel) + bits[:, None])
                columns = [part.column("word"), pa.array(np.log10((every + 0.1) / smooth)), pa.array((every > 0) * 1.0)]
                ends_at = np.arange(len(part) + 1, dtype=np.int32) * costs.shape[1]
                columns.append(pa.ListArray.from_arrays(ends_at, costs.ravel()))
                yield pa.RecordBatch.from_arrays(columns, ["word", "base", "known", "costs"])

    prices = vocabulary.mapInArrow(priced, fields)
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "word", "language", "n", "tokens", "base", "known", "mixed"]

    def read(batches):
        """Per text the costs of its codes, and its other words to be joined."""
        for batch in batches:
            for part in _parts(batch):
                symbols, begins, places, others = codes.read(part.column(1))
                languages = codes.languages(symbols, begins)
                cost = np.zeros(len(symbols))
                for owner, ones, hashed in codes.bits(symbols, begins, languages):
                    first, last = owner[0], owner[-1] + 1
                    cost[first:last] = np.bincount(owner - first, words.cost(ones, hashed), last - first)
                sizes = np.diff(np.append(begins, len(symbols)))
                known = (symbols < codes.end) | ((symbols == codes.end) & (ends > 0))
                sums = [np.add.reduceat(v, begins) for v in (plain[symbols], known.astype(float), cost)]
                size = pc.binary_length(part.column(1)).fill_null(0).cast(pa.int64())
                none = [pa.nulls(len(part), pa.string()), pa.nulls(len(part), pa.int32())]
                yield pa.RecordBatch.from_arrays([part.column(0), *none, size, pa.array(sizes.astype(float)), *map(pa.array, sums)], columns)
                who = np.repeat(np.arange(len(begins)), sizes)
                counted = _tallied(who=who[places], word=others, language=languages[places].astype(np.int32)).combine_chunks()
                for found in counted.to_batches():
                    whose, word, language, n = found.columns
                    rows = [part.column(0).take(whose), word, language, n]
                    yield pa.RecordBatch.from_arrays([*rows, *[pa.nulls(len(found), pa.float64())] * 4], columns)

    layout = f"doc_id {kind}, word string, language int, n bigint, tokens double, base double, known double, mixed double"
    parts = written(docs.select("doc_id", "text").mapInArrow(read, layout), "text-costs")
    joined = parts.where("word is not null").select("doc_id", "word", "language", F.col("n").alias("times")).join(prices, "word")
    joined = joined.select(
        "doc_id", F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("tokens"),
        *[(F.col(c) * F.col("times")).alias(c) for c in ("base", "known")],
        (F.get("costs", F.col("language")) * F.col("times")).alias("mixed"),
    )
    total = parts.where("word is null").drop("word", "language").unionByName(joined)
    total = total.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n", "tokens", "base", "known", "mixed")])
    return total.select(
        "doc_id",
        F.col("tokens").cast("bigint").alias("n_tokens"),
        F.col("known").cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"),
        (F.col("mixed") / float(np.log(10))).alias("score"),
        (-F.col("mixed") / float(np.log(2)) / F.greatest("n", F.lit(1))).alias("bits_per_byte"),
    )
