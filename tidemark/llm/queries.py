"""The jobs over a folder of input tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination
from tidemark.llm import language_id as languages
from tidemark.llm import lexical_search
from tidemark.llm import line_dedup as lines
from tidemark.llm import lm_scoring as lm
from tidemark.llm import packing
from tidemark.llm import sharding as shards
from tidemark.llm import simhash
from tidemark.llm import substring_dedup as passages
from tidemark.llm import toxicity as toxic
from tidemark.llm import token_counts as tokens
from tidemark.llm import vector_search


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def default_tokenizer() -> str:
    """The tokenizer file used unless a job is given one: in ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines of three-line passages that occur earlier."""
    out = lines.remove_repeated_lines(documents(spark, root))
    return out.select("doc_id", "text", "n_lines", "n_removed")


def simhash_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    out = simhash.near_duplicates(documents(spark, root), shingle=3, max_bits=2)
    return out.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def sharding(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards of near equal bytes."""
    out = shards.shard_documents(documents(spark, root), shards=16)
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def best_fit_packing(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's token pieces, packed into sequences of 2,048 tokens."""
    return packing.pack(documents(spark, root), tokenizer or default_tokenizer(), size=2048, end_id=0)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning: by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame):
    """Toxicity learned from the labelled part of ``docs`` that is not held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(5, 0))
    return toxic.learn(docs.select("doc_id", "text"), labels)


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = documents(spark, root)
    out = toxic.score(docs.select("doc_id", "text"), toxicity_model(spark, root, docs))
    return out.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    return decontamination.find_questions(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, root)
    trees = languages.learn(docs.where(~held_out(3, 1)).select("doc_id", "text", "lang"))
    out = languages.predict(docs, trees)
    return out.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(spark.read.parquet(f"{root}/embeddings.parquet"), every=20, k=20)


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 50-word passages that occur in an earlier one."""
    out = passages.remove_repeats(documents(spark, root))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def lm_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document by a model of nine tenths of them."""
    docs = documents(spark, root).select("doc_id", "text", "lang", (~held_out(10, 0)).alias("learn"))
    return lm.score(docs).withColumn("held_out", held_out(10, 0))


def token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed one sequence of 2,048."""
    out = tokens.with_token_counts(documents(spark, root).select("doc_id", "text"), tokenizer or default_tokenizer())
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes")
    return out.select("doc_id", size, "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item."""
    return lexical_search.rank_documents(spark.read.parquet(f"{root}/benchmark.parquet"), documents(spark, root), k=10)
