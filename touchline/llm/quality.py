"""Choosing documents that look like a target set, by importance resampling.

Two generative models of hashed words and word pairs are learned: one from the target documents, one from all documents
that the target was chosen from. The log ratio of a document's probabilities under both is its importance. Adding Gumbel
noise and taking the largest values draws a sample without replacement in which documents appear in proportion to their
importance.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.llm.words import SPACED, pieces, runs, words_of
from touchline.operators.merge import materialize

#: Parameters of each generative model. With few, rare words that tell documents apart share theirs with common ones.
BUCKETS = 1 << 20
#: Counts of neighbouring buckets travel together, packed.
BLOCK = 1 << 12


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word and word pair, and the document each belongs to."""
    words = words_of(texts, SPACED, lower=True)
    owners = np.repeat(np.arange(len(texts)), np.diff(words.first))
    pairs = runs(words.hashes, 2)
    inside = owners[:-1] == owners[1:] if len(owners) else np.zeros(0, bool)
    hashes = np.concatenate([words.hashes, pairs[inside]])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owners, owners[:-1][inside]])


def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in all documents and in the target ones."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for piece in pieces(batches, "text"):
        buckets, owners = features(piece["text"])
        target = np.asarray(piece["target"].cast(pa.int8())).astype(bool)[owners]
        for row, found in zip(counts, (buckets, buckets[target])):
            np.add.at(row, found, 1)
    for block in np.unique(np.flatnonzero(counts[0]) // BLOCK).tolist():
        packed = zlib.compress(counts[:, block * BLOCK : (block + 1) * BLOCK].tobytes(), 1)
        yield pa.record_batch([pa.array([block]), pa.array([packed])], ["block", "counts"])


def add_counts(blocks: pa.Table) -> pa.Table:
    """The sum of the counts of one block, not packed."""
    total = sum(np.frombuffer(zlib.decompress(packed), np.int64) for packed in blocks["counts"].to_pylist())
    return pa.table({"block": blocks["block"][:1], "counts": [total.tobytes()]})


def judged_ids(target: DataFrame, among: DataFrame) -> DataFrame:
    """The ids of `among`, each once, and whether each is in `target`."""
    wanted = target.select("doc_id", F.lit(True).alias("target")).distinct()
    return among.select("doc_id").distinct().join(wanted, "doc_id", "left").withColumn(
        "target", F.coalesce("target", F.lit(False)))


def importance(docs: DataFrame, target: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Each document's doc_id, text_key and log_ratio: its mean log importance per word or pair.

    `target` lists the doc_ids of the target documents, `among` those of all that were judged, None for all ids. The
    target's counts are scaled to the size of all judged documents, and both models add one to every count. So words that
    no judged document has say nothing. A text without words has the log ratio 0.
    """
    texts = docs.select("doc_id", tables.fingerprint().alias("text_key"), "text")
    keys = texts.select("doc_id", "text_key").join(
        judged_ids(target, docs if among is None else among), "doc_id").select("text_key", "target").distinct()
    _, judged = tables.parted(docs.select("doc_id", "text"), keys)
    found = judged.join(keys, F.col("_key") == F.col("text_key")).select("row.text", "target").mapInArrow(
        count_features, "block long, counts binary").groupBy("block").applyInArrow(
        add_counts, "block long, counts binary").toArrow()
    counts = np.zeros((2, BUCKETS), np.int64)
    for block, own in zip(found["block"].to_pylist(), found["counts"].to_pylist()):
        counts[:, block * BLOCK : (block + 1) * BLOCK] = np.frombuffer(own, np.int64).reshape(2, -1)
    everywhere, wanted = counts
    ratios = np.log((wanted * (everywhere.sum() / max(1, wanted.sum())) + 1) / (everywhere + 1))
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            buckets, owners = features(piece["text"])
            n = np.bincount(owners, minlength=len(piece))
            total = np.bincount(owners, shared.value[buckets], minlength=len(piece))
            yield pa.record_batch([piece["doc_id"], piece["text_key"], pa.array(total / np.maximum(n, 1))],
                                  ["doc_id", "text_key", "log_ratio"])

    return texts.mapInArrow(
        weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, log_ratio double")


def resampled(weighted: DataFrame, share: float, temperature: float = 0.01) -> DataFrame:
    """Adds `drawn`: whether a document is among the `share` with the largest log_ratio / temperature plus Gumbel noise.

    The noise depends on the document alone, so a repeated run draws the same sample; equal values go by fingerprint.
    Ranks come from range partitions and their sizes, so no task sees more than its range.
    """
    uniform = (F.abs(F.xxhash64("text_key", F.lit("gumbel")) % (1 << 52)) + 0.5) / (1 << 52)
    key = F.col("log_ratio") / temperature - F.log(-F.log(uniform))
    ranges = materialize(weighted.withColumn("key", key).orderBy(F.desc("key"), "text_key").withColumn(
        "part", F.spark_partition_id()))
    sizes = ranges.groupBy("part").count()
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    total = F.sum("count").over(Window.partitionBy())
    sizes = sizes.select("part", before.alias("before"), total.alias("total"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("key"), "text_key"))
    return ranges.withColumn("place", place).join(F.broadcast(sizes), "part").withColumn(
        "drawn", F.col("place") + F.col("before") <= F.ceil(F.col("total") * share)).drop("part", "place", "before", "total")


def resembling(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Draws as large a share of the documents as the good and not toxic ones have among the labelled ones.

    Labels are doc_id, quality and toxic. Those that leave open whether a document is good do not count. No documents give
    no rows; documents without any label raise an error.
    """
    judged = labels.withColumn("good", F.expr("quality = 1 AND toxic = 0")).filter("good IS NOT NULL")
    good = judged.filter("good")
    share = docs.select("doc_id").join(judged_ids(good, judged), "doc_id").agg(F.avg(F.col("target").cast("int"))).first()[0]
    if share is None and not docs.isEmpty():
        raise ValueError("no document is labelled, so the share of good ones is unknown")
    return resampled(importance(docs, good, judged), share or 0.0)


def run_resampled(spark: SparkSession, root: str) -> DataFrame:
    """Draws documents of `root` that resemble those labelled as good and not toxic."""
    drawn = resembling(tables.read(spark, root, "documents"), tables.read(spark, root, "labels"))
    return drawn.select("doc_id", "log_ratio", "drawn")
