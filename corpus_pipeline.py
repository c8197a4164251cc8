"""From crawled documents to token ids: every stage works on all documents that the one before it kept."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, exact_dedup, language, similarity_join, tables, tokens
from touchline.operators.merge import materialize

#: Bytes of texts that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Bounds the memory of a stage: an executor and its workers hold several copies of each batch they exchange."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in none of the languages learned from the labelled ones."""
    return language.identified(docs, language.learn_languages(docs)).filter("accepted").select("row.*")


@in_small_batches
def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return tables.only(docs, exact_dedup.exact_duplicates(docs).filter("kept"))


@in_small_batches
def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    groups = similarity_join.similarity_groups(docs).groupBy("group_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"))
    return tables.only(docs, groups.select("first.text_key"))


@in_small_batches
def free_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain passages of the benchmark."""
    found = decontamination.contaminated_documents(docs, tables.read(spark, sf_dir, "benchmark"))
    return tables.without(docs, found.filter("n_hit > 0"))


@in_small_batches
def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with a digest of the text they decode to."""
    return tokens.encoded(docs, tokens.tokenizer_json()).select(
        "doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_contents),
    ("benchmark decontamination", free_of_benchmark),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of `sf_dir`; each stage's result is a written table."""
    docs = tables.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
