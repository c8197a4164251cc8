"""Exact deduplication whose merges stay small however many copies one text has.

Copies are combined three times: inside each input partition, inside salted digest groups, and across the salts. Each
step groups by digest and full content, so two texts with the same digest are never taken for copies, and only the
winner of each group travels on. Documents then look up their winner by digest, in a join that Spark splits when one
digest is very frequent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.operators.merge import materialize

#: Reducers that share the copies of one text.
SALTS = 32


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, text_key.

    Texts are equal when they are identical without their ASCII white space; a null text is empty. Of equal texts the
    longest original stays, then the smallest id; a null id loses to any other. Of rows that repeat an id and a text
    exactly one stays. An empty table gives no rows. `digest` only groups candidates: a weak one costs time and never
    changes a result.
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
    keyed = docs.select(
        "doc_id", content.alias("content"), F.coalesce(F.char_length("text"), F.lit(0)).alias("size"),
        tables.fingerprint().alias("text_key")).withColumn("digest", digest(F.col("content")))

    rank = F.struct("size", (-F.col("doc_id")).alias("order"))
    salted = keyed.withColumn("salt", F.spark_partition_id() % SALTS).groupBy("salt", "digest", "content").agg(
        F.max(rank).alias("best"), F.count("*").alias("n"))
    winners = salted.repartition("digest").groupBy("digest", "content").agg(
        F.max("best").alias("best"), F.sum("n").alias("group_size"))
    shared = F.count("*").over(Window.partitionBy("digest")) > 1
    winners = materialize(winners.select(
        "digest", F.when(shared, F.col("content")).alias("content"), (-F.col("best.order")).alias("keep_id"),
        "group_size"))

    def looked_up(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
        """Numbers the rows that repeat an id and a text before the join, which Spark can then split."""
        repeats = Window.partitionBy("doc_id", *keys).orderBy(F.desc("size"), "text_key")
        return rows.withColumn("place", F.row_number().over(repeats)).join(groups, keys).drop("content")

    found = looked_up(keyed.drop("content"), winners.filter("content is null").drop("content"), ["digest"])
    clashing = winners.filter("content is not null")
    if not clashing.isEmpty():
        found = found.unionByName(looked_up(keyed, clashing, ["digest", "content"]))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"), "text_key")


def run_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups the documents of `root` whose texts differ at most in white space."""
    return exact_duplicates(tables.read(spark, root, "documents"))
