"""Runs of words, token counts and lexical ranking on small made-up rows, against brute force."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.lexical_search import rank_documents
from tidemark.llm.periodic_runs import WaveletTree, collapse_runs, run_report
from tidemark.llm.token_counts import with_token_counts

SCHEMA = "doc_id long, text string, found string, runs string"
ODD = [None, "", " \n\t ", "One", "one", "é\x00 ü", "x " * 5000, "A b\nc", "A b\nc"]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "f", "r") for i, t in enumerate(texts)], SCHEMA)


def _plain_runs(words):
    """All runs by comparing the words with themselves, one period after another."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q) and all(words[i : j + q - d] != words[i + d : j + q] for d in range(1, q)):
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_plain_loops(spark):
    rng, texts = random.Random(3), []
    for _ in range(300):
        words = []
        while rng.random() < 0.8:
            unit = [rng.choice("abcd"[: rng.randrange(1, 5)]) for _ in range(rng.choice([1, 2, 3, 5, 9, 17, 30]))]
            words += unit * rng.randrange(1, 7) + unit[: rng.randrange(len(unit))]
        texts.append(" ".join(words))
    texts += ODD
    out = {r.doc_id: r for r in collapse_runs(_docs(spark, texts), runs="spans", collapsed="short").collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = _plain_runs(words)
        dropped = {k for s, length, q in expected for k in range(s + q, s + length)}
        assert [tuple(r) for r in out[i].spans] == expected
        assert out[i].short == b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()
        assert (out[i].found, out[i].runs) == ("f", "r")


def test_run_report_names_the_run_with_most_repetitions(spark):
    docs = _docs(spark, ["a b " * 4 + "x " * 7 + "y " * 7, "no run here"])
    first, second = sorted(run_report(docs).collect())
    assert first[:6] == (0, 3, 8, 7, 1, 7000)
    assert second[:6] == (1, 0, None, None, None, None)
    assert run_report(docs.limit(0)).count() == 0


def test_wavelet_tree_finds_the_next_value():
    rng = np.random.default_rng(1)
    values = rng.permutation(200)
    low = rng.integers(0, 200, 500)
    high, above = low + rng.integers(0, 60, 500).clip(0, 200 - low), rng.integers(0, 200, 500)
    expected = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, above)]
    assert WaveletTree(values, 8).successor(low, high, above).tolist() == expected


def test_token_counts_match_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    letters = "abcdefghijklmnorstuvlre''''  stmd<>|!?.,0123\n\téİΣ ́中١\x1c\x00😀"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3000)] + ODD
    texts += ["a" * 300, "ab" * 200, "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "'ll 're 'r 'rest !'s '", "'l", "word's" * 100_000]
    found = {r.doc_id: r.n_tokens for r in with_token_counts(_docs(spark, texts), path).collect()}
    library = Tokenizer.from_file(path)
    assert [found[i] for i in range(len(texts))] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert with_token_counts(_docs(spark, texts[:1]).limit(0), path).count() == 0


def test_only_tokenizers_with_word_ends_are_compiled(spark):
    from tidemark.llm.token_counts import TokenCounter

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError):
            TokenCounter(file.read())


def _plain_ranking(items, texts, k):
    """Every item scored against every document."""
    small = {c: c + 32 for c in range(65, 91)}
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(small))
    docs = [(i, Counter(terms(t))) for i, t in enumerate(texts) if terms(t)]
    n_docs, total = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(w for _, c in docs for w in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in docs:
            m = 25 + 75 * sum(c.values()) * n_docs // total
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
            scored.append((-sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms(text)), i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1) if s]
    return sorted(out)


def test_ranking_matches_all_scores(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{int(rng.expovariate(0.05))}{rng.choice(['', ',', '-x', 'É'])}" for _ in range(n))
    texts = [text(rng.randrange(1, 80)) for _ in range(400)] + ODD
    texts += [texts[0]] * 30
    items = [(i, text(rng.randrange(1, 15))) for i in range(40)] + [(40, None), (41, "unseen"), (42, texts[0])]
    asked = spark.createDataFrame(items + items[:2], "item_id int, text string")
    found = rank_documents(asked, _docs(spark, texts), k=5)
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == _plain_ranking(items, texts, 5)
    assert rank_documents(asked, _docs(spark, texts).limit(0)).count() == 0
    assert rank_documents(asked.limit(0), _docs(spark, texts)).count() == 0
