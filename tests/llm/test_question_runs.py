"""Contamination is judged by words in a row, against brute force over made-up questions."""

from __future__ import annotations

import random

from tidemark.llm.decontamination import find_questions


def _longest_shared(a: list[str], b: list[str]) -> int:
    """Length of the longest run of words that two texts share."""
    best, row = 0, [0] * (len(b) + 1)
    for x in a:
        row = [0] + [row[j] + 1 if x == y else 0 for j, y in enumerate(b)]
        best = max(best, *row)
    return best


def test_long_questions_need_words_in_a_row(spark):
    rng = random.Random(6)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]  # few, so that texts agree by chance
    text = lambda n: rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=n)
    items = {i: text(rng.randrange(300, 1200)) for i in range(12)}
    docs = {i: text(rng.randrange(50, 600)) for i in range(200)}
    for i in range(20):  # passages that are planted
        item, n = items[i % 12], 90
        at = rng.randrange(len(item) - n)
        docs[1000 + i] = text(40) + item[at : at + n] + text(40)
    found = find_questions(
        spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string"),
    ).select("doc_id", "item_id").collect()
    assert {(1000 + i, i % 12) for i in range(20)} <= {tuple(r) for r in found}
    assert all(_longest_shared(docs[r.doc_id], items[r.item_id]) >= 8 for r in found)
    assert not [r for r in found if r.doc_id < 1000 and _longest_shared(docs[r.doc_id], items[r.item_id]) < 12]


def test_a_short_question_with_one_other_word_is_found(spark):
    asked = "which of the old bridges over the river was closed in spring after the flood had passed"
    docs = [(1, f"so {asked.replace('river', 'canal')} then"), (2, "the old bridges over the river are closed in the spring"), (3, asked)]
    found = find_questions(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, asked)], "item_id long, text string")
    )
    assert sorted(r.doc_id for r in found.collect()) == [1, 3]
