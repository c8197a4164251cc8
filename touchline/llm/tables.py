"""Reading the corpus tables and selecting documents by what an operator decided."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.sources.tables import table_path

#: Bits in a map of marked documents. Documents that share a bit are looked at without need, which changes no result.
MARK_BITS = 27


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fingerprint() -> Column:
    """Names a document in joins. Rows that share only an id, or only a text, have different fingerprints."""
    return F.xxhash64("doc_id", "text")


def marks_of(keys: DataFrame) -> np.ndarray:
    """A map of 2**MARK_BITS bits, whatever the number of keys, in which each `text_key` sets the bit its lowest bits name."""
    slot = F.col("text_key").bitwiseAND(F.lit((1 << MARK_BITS) - 1)) + 1
    found = keys.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toPandas()
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for block, bits in zip(found["block"], found["bits"]):
        marks[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def in_marks(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each key is marked; true for all keys the map was made of and for few others."""
    slots = keys & ((1 << MARK_BITS) - 1)
    return (marks[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def parted(docs: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents that are surely not in `keys.text_key`, and those that may be: `row` with all columns, and _key, their fingerprint.

    Only the second part has to be joined, so the texts of the first one are not shuffled.
    """
    marks = docs.sparkSession.sparkContext.broadcast(marks_of(keys))

    @F.pandas_udf("boolean")
    def is_marked(found: pd.Series) -> pd.Series:
        return pd.Series(in_marks(found.to_numpy(), marks.value))

    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    keyed = docs.select(row, fingerprint().alias("_key")).withColumn("_marked", is_marked("_key"))
    return keyed.filter("not _marked").drop("_marked"), keyed.filter("_marked").drop("_marked")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose fingerprint is not in `dropped.text_key`, with all their columns."""
    settled, open_docs = parted(docs, dropped)
    return settled.union(open_docs.join(dropped.select(F.col("text_key").alias("_key")), "_key", "left_anti").select(
        settled.columns)).select("row.*")


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose fingerprint is in `kept.text_key`, with all their columns; of repeated rows one stays."""
    kept = kept.select("text_key").distinct()
    counts = docs.select(fingerprint().alias("text_key")).groupBy("text_key").count()
    single = counts.filter("count = 1").join(kept, "text_key", "left_semi").select("text_key")
    settled, open_docs = parted(docs, counts.select("text_key").join(single, "text_key", "left_anti"))
    place = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    first = open_docs.withColumn("_place", place).filter("_place = 1").drop("_place")
    return settled.union(first.join(kept.withColumnRenamed("text_key", "_key"), "_key", "left_semi").select(
        settled.columns)).select("row.*")
