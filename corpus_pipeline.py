"""Prepares a folder of documents for training a language model.

Each stage takes what its predecessor kept: toxic documents go, passages that
repeat line by line are cut, one document of each near-duplicate group stays,
documents that hold benchmark questions go, and the rest is packed into token
sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, line_dedup, packing, queries, simhash
from tidemark.llm import toxicity as toxic
from tidemark.llm.staging import row_key, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half; those without a text stay."""
    model = queries.toxicity_model(spark, sf_dir, docs)
    return toxic.score(docs, model, name="toxicity_score").where("toxicity_score < 0.5").select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines of three-line passages that occur earlier."""
    out = line_dedup.remove_repeated_lines(docs)
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return out.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id if any has one.

    Ids may be missing or repeated, so a document is known by its id and text."""
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    groups = simhash.near_duplicates(keyed, shingle=3, max_bits=2, id_col="_key")
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_key"))
    kept = keyed.join(first.distinct(), "_key", "left_semi")
    return kept.dropDuplicates(["_key"]).select(*docs.columns)


def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the benchmark."""
    return decontamination.without_questions(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2,048 tokens."""
    return packing.pack(docs, queries.default_tokenizer(), size=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_questions),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and reread."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
