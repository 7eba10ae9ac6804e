"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from tidemark.llm import decontamination

SCHEMA = "doc_id long, text string"


def test_different_documents_with_missing_or_repeated_ids_stay(spark):
    rng = random.Random(1)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(5))
    rows = [(None, a), (None, b), (5, c), (5, d), (7, c), (None, d), (None, a), (5, c), (9, e)]
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (None, b), (5, c), (5, d), (9, e)], key=str)


def test_a_question_removes_only_its_own_document(spark):
    # a made-up question
    asked = "which of the old bridges over the river was closed in spring after the flood had passed"
    rows = [(None, f"so {asked} indeed"), (None, "clean"), (3, asked), (3, "clean too"), (4, None)]
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    kept = decontamination.without_questions(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, "clean"), (3, "clean too"), (4, None)], key=str)
