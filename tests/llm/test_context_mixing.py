"""Context mixing: word order counts, and the plain estimate equals a direct count."""

import math
import random
import subprocess
import sys
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np

from tidemark.llm import lm_scoring, queries

SCHEMA = "doc_id long, text string, lang string, source string"


def _chain(rng: random.Random, n: int) -> str:
    """Made-up text in which each word has only three followers."""
    word, out = 0, []
    for _ in range(n):
        word = (word * 3 + rng.randrange(3)) % 200
        out.append(f"w{word}")
    return " ".join(out)


def test_a_shuffled_text_is_less_likely(spark):
    rng = random.Random(1)
    rows = [(i, _chain(rng, 80), "x", True) for i in range(400)]
    for i in range(20):
        words = _chain(rng, 80).split()
        rows += [(1000 + i, " ".join(words), None, False), (2000 + i, " ".join(rng.sample(words, len(words))), None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, learn boolean")
    score = {r.doc_id: r.score for r in lm_scoring.score(docs).where("doc_id >= 1000").collect()}
    assert all(score[1000 + i] > 0.8 * score[2000 + i] for i in range(20))


def test_word_counts_equal_a_direct_count(spark, tmp_path):
    rng = random.Random(2)
    odd = [None, "", " \t\n", "Ä ä A a", "a b a b", "one " * 3000, "one " * 3000, "never-seen-elsewhere"]
    texts = [" ".join(f"W{int(rng.expovariate(0.05))}" for _ in range(rng.randrange(60))) for _ in range(80)] + odd
    rows = [(i, t, rng.choice(["x", "y", None]), "s") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.lm_scoring(spark, str(tmp_path)).collect()}

    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}  # None: the end
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(counts.values())
    assert len(found) == len(texts)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0


def test_nothing_to_learn_from_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "some words", "x", False), (2, None, None, None)], "doc_id long, text string, lang string, learn boolean")
    rows = lm_scoring.score(docs).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert all(r.score < 0 for r in rows)
    assert lm_scoring.score(docs.limit(0)).count() == 0


def test_codes_share_out_no_more_than_all_probability():
    """Over all words that can come next, the probabilities add up to at most 1."""
    times = [50, 30, 9, 5, 5]
    codes = lm_scoring.WordCodes([b"a", b"b", b"c", b"d", b"e"], times, 10, 7, np.zeros((5, 1)))
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 9, (lm_scoring.REACH, 2 * lm_scoring.CODE_SLOTS)).astype(np.float32)
    mixer = lm_scoring.BitMixer(counts)
    total = 0.0
    for symbol in range(7):
        symbols, begins = np.array([2, 0, symbol]), np.array([0])
        for owner, ones, hashed in codes.bits(symbols, begins, np.zeros(3, np.int64)):
            total += np.exp(mixer.cost(ones, hashed)[owner == 2].sum())
    assert 0 < total <= 1 + 1e-5


def test_codes_of_many_words_are_made_in_one_pass():
    """Ten times the words take about ten times as long, not a hundred times."""

    def seconds(n: int) -> float:
        words, times = [b"w%d" % i for i in range(n)], [*range(n, 0, -1)]
        begin = time.process_time()
        lm_scoring.WordCodes(words, times, 10, 7, np.zeros((n, 1)))
        return time.process_time() - begin

    assert seconds(30_000) < 40 * min(seconds(3_000) for _ in range(3))


#: Counts made-up words as a worker does, then prints the MB that the process still holds more than before.
_COUNTING = """
import resource
import numpy as np, pyarrow as pa
from tidemark.llm import lm_scoring

def resident():
    return int(open("/proc/self/statm").read().split()[1]) * resource.getpagesize() / 1e6

def batches():
    rng = np.random.default_rng(1)
    for _ in range(4):
        texts = [" ".join(map(str, rng.integers(0, 10**9, 200))) for _ in range(1000)]
        yield pa.RecordBatch.from_pydict({"text": texts, "gate": np.zeros(1000, np.int32)})

for _ in lm_scoring._counts([next(batches())]):
    pass
before = resident()
words = sum(len(found) for found in lm_scoring._counts(batches()))
print(words, resident() - before)
"""


def test_a_worker_gives_memory_back_after_counting():
    ran = subprocess.run([sys.executable, "-c", _COUNTING], cwd=Path(__file__).parents[2], capture_output=True, text=True, check=True)
    words, kept = map(float, ran.stdout.split())
    assert words > 790_000 and kept < 50
