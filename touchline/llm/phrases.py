"""Phrases whose words belong together, found without counting every run of words.

A phrase is scored by how often it occurs against the occurrences of its two parts, at the weakest cut. The counts of a
pair of words bound the score of every phrase that grows from it, since a phrase occurs no more often than the pair.
So only the pairs with the best bounds are grown; a language is settled once enough phrases with scores at or above the
bounds of all other pairs have survived, and otherwise more pairs are grown.

Texts are read a few times instead of shuffling their words. A table of counters tells beforehand which runs of words are
surely too rare. It grows with the number of words, as full counters would rule out nothing. It never hides a frequent
run, so it costs time at worst.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm import tables
from touchline.llm.words import mixed, pieces, runs, separators, words_of
from touchline.operators.merge import materialize

#: Words of the longest phrases.
MOST_WORDS = 4
#: Occurrences a phrase needs.
LEAST_COUNT = 30
#: Phrases returned for each language.
BEST = 2000
#: A perfect score, reached by parts that never occur apart, is half of this.
SCALE = 2_000_000
#: A phrase is dropped for a longer one that has at least this share of its occurrences, in hundredths.
ABSORBED = 80
#: Pairs grown at first, as a multiple of BEST, and by how much more each further time.
FIRST_GROWN, MORE_GROWN = 4, 4
#: Language of documents that name none.
UNKNOWN = "und"
#: Counters for the runs of each length: 2 to the power of these at least and at most, and words for each one in between.
LEAST_BITS, MOST_BITS, SHARED = 24, 27, 8
BLOCK_BITS = 16

STOPS = ".,;:!?\n\x0b\x0c\r"
INSIDE = separators(" \t" + STOPS)
IS_STOP = ~separators(STOPS)


class Runs:
    """The words of a piece of the corpus and the runs that they form; words of different languages are different."""

    def __init__(self, piece: pa.RecordBatch):
        words = words_of(piece["text"], INSIDE, lower=True)
        documents = np.repeat(np.arange(len(piece)), np.diff(words.first))
        langs = piece["lang"].dictionary_encode()
        self.langs, self.lang_of = langs.dictionary, np.asarray(langs.indices)[documents]
        marks = np.array([zlib.crc32(b"1" + x.encode()) << 32 | zlib.crc32(b"2" + x.encode()) for x in self.langs.to_pylist()], np.uint64)
        self.words, self.data = words, words.data
        self.hashes = mixed(words.hashes ^ marks[self.lang_of]) if len(documents) else words.hashes
        #: Words that no stop and no end of a document parts have the same number.
        self.stretch = np.cumsum(IS_STOP[words.data])[words.starts] + documents

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of `size` words start, and their fingerprints."""
        found = runs(self.hashes, size)
        at = np.flatnonzero(self.stretch[: len(found)] == self.stretch[size - 1 :][: len(found)])
        return at, found[at]


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each occurs first, and how often it occurs."""
    return np.unique(keys, return_index=True, return_counts=True)


WORDS = "word long, lang string, text string, n long"


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each piece, and for each language a row without a word that counts them all."""
    for piece in pieces(batches, "text"):
        held = Runs(piece)
        keys, first, n = grouped(held.hashes)
        raw = held.data.tobytes()
        spelled = [raw[a:b] for a, b in zip(held.words.starts[first].tolist(), held.words.ends[first].tolist())]
        names = ["word", "lang", "text", "n"]
        yield pa.record_batch([pa.array(keys.view(np.int64)), held.langs.take(pa.array(held.lang_of[first])),
                               pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(n)], names)
        none = len(held.langs)
        yield pa.record_batch([pa.nulls(none, pa.int64()), held.langs, pa.nulls(none, pa.string()),
                               pa.array(np.bincount(held.lang_of, minlength=none))], names)


def counter_bits(words: int) -> int:
    """The power of two of counters that keeps them from filling up with rare runs of so many words."""
    return min(max((words // SHARED).bit_length(), LEAST_BITS), MOST_BITS)


def count_cells(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The counters of a task, in compressed blocks; none counts beyond LEAST_COUNT."""
    counts = np.zeros((MOST_WORDS - 1, 1 << bits), np.uint8)
    for piece in pieces(batches, "text"):
        held = Runs(piece)
        for row, size in zip(counts, range(2, MOST_WORDS + 1)):
            cells, n = np.unique(held.of(size)[1] >> np.uint64(64 - bits), return_counts=True)
            row[cells] = np.minimum(row[cells] + n, LEAST_COUNT)
    blocks = counts.reshape(-1, 1 << BLOCK_BITS)
    yield pa.record_batch([pa.array(range(len(blocks)), pa.int32()), pa.array([zlib.compress(b.tobytes(), 1) for b in blocks])],
                          ["block", "counts"])


def add_cells(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit for each counter of a block: whether it reaches LEAST_COUNT over all tasks."""
    total = np.zeros(1 << BLOCK_BITS, np.int64)
    for batch in batches:
        for counts in batch["counts"].to_pylist():
            total += np.frombuffer(zlib.decompress(counts), np.uint8)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(total >= LEAST_COUNT).tobytes()])],
                          ["block", "bits"])


def frequent_cells(texts: DataFrame, words: int) -> np.ndarray:
    """For runs of 2, 3 and more words a map of the counters that reach LEAST_COUNT over all texts, which have so many words."""
    size = counter_bits(words)
    found = texts.mapInArrow(lambda batches: count_cells(batches, size), "block int, counts binary").groupBy("block").applyInArrow(
        add_cells, "block int, bits binary").toPandas()
    bits = np.zeros(((MOST_WORDS - 1) << size - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for block, value in zip(found["block"], found["bits"]):
        bits[block] = np.frombuffer(value, np.uint8)
    return bits.reshape(MOST_WORDS - 1, -1)


def is_set(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the counters of these fingerprints are marked in a map of one bit for each."""
    cells = keys >> np.uint64(65 - (8 * len(bits)).bit_length())
    return (bits[cells >> np.uint64(3)] << (cells & np.uint64(7)).astype(np.uint8) & 128).astype(bool)


COUNTS = "key long, phrase array<long>, n long"


def count_runs(texts: DataFrame, frequent, sizes: range, chosen) -> DataFrame:
    """The exact counts of the chosen runs of words that occur LEAST_COUNT times: key, phrase (its words), n.

    `chosen` tells from a piece's runs, their places and fingerprints which ones to count. It has to choose all
    occurrences of a run or none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            held = Runs(piece)
            for size in sizes:
                at, keys = held.of(size)
                kept = is_set(keys, frequent.value[size - 2])
                at, keys = at[kept], keys[kept]
                kept = chosen(held, at, keys)
                keys, first, n = grouped(keys[kept])
                words = held.hashes[at[kept][first][:, None] + np.arange(size)].view(np.int64)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.ListArray.from_arrays(
                    pa.array(np.arange(len(keys) + 1) * size, pa.int32()), pa.array(words.reshape(-1))), pa.array(n)],
                    ["key", "phrase", "n"])

    counted = texts.mapInArrow(count, COUNTS).groupBy("key", "phrase").agg(F.sum("n").alias("n"))
    return materialize(counted.filter(F.col("n") >= LEAST_COUNT))


def marks_of(spark: SparkSession, keys: DataFrame):
    """A map of fixed size in which the `key` column's fingerprints are marked; others seldom are."""
    return spark.sparkContext.broadcast(tables.marks_of(keys.select(F.col("key").alias("text_key"))))


@F.pandas_udf(T.LongType())
def run_key(phrases: pd.Series) -> pd.Series:
    return pd.Series([runs(p.view(np.uint64), len(p)).view(np.int64)[0] for p in phrases], dtype="int64")


def share(part: str, total: str) -> Column:
    """The whole part of SCALE * part / total, which may pass 64 bits on the way."""
    return F.expr(f"{SCALE}BD * cast({part} AS decimal(20, 0)) div ({total})")


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds to each phrase its weakest cut: l, r and score.

    A second part that `counts` lacks counts as often as the phrase, which it does at least, so the score is the highest
    one possible; `missing` is then that part, else null.
    """
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1))).select(
        "key", "phrase", "n", "k", F.slice("phrase", F.lit(1), F.col("k")).alias("head"),
        F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k")).alias("tail"))
    heads, tails = (counts.select(F.col("phrase").alias(x), F.col("n").alias(y)) for x, y in (("head", "l"), ("tail", "r")))
    cut = cut.join(heads, "head").join(tails, "tail", "left").withColumn("score", share("n", "l + coalesce(r, n)"))
    return cut.groupBy("key", "phrase", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("weakest"), F.max(F.when(F.col("r").isNull(), F.col("tail"))).alias("missing")).select(
        "key", "phrase", "n", "weakest.l", "weakest.r", "weakest.score", "missing")


FOUND = ["lang", "phrase", "n", "l", "r", "score"]


def grown(texts: DataFrame, frequent, words: DataFrame, pairs: DataFrame, limits: DataFrame) -> DataFrame:
    """The phrases that score at least their language's limit and are not absorbed by a longer one.

    `words` and `pairs` have the frequent ones with their counts, and `limits` the `least` score of each language. Pairs
    whose bound is lower are not grown.
    """
    spark = texts.sparkSession
    open_pairs = pairs.join(F.broadcast(limits), "lang")
    begun = marks_of(spark, open_pairs.filter("bound >= least"))

    def near_begun(held: Runs, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Phrases that begin with a chosen pair, and those with one word before it, which may absorb what it begins."""
        begins = np.zeros(len(held.hashes), bool)
        places, found = held.of(2)
        begins[places] = tables.in_marks(found.view(np.int64), begun.value)
        return begins[at] | begins[at + 1]

    longer = count_runs(texts, frequent, range(3, MOST_WORDS + 1), near_begun)
    short = words.select(F.array("word").alias("phrase"), "n").union(pairs.select("phrase", "n"))

    def promising(parts: DataFrame) -> DataFrame:
        """Longer phrases that reach the limit, or may still do so once all their parts are counted."""
        found = scored(longer, short.union(parts)).join(words.select(F.col("word").alias("first"), "lang"), F.col("phrase")[0] == F.col("first"))
        return materialize(found.join(F.broadcast(limits), "lang").filter("score >= least").select(*FOUND, "missing"))

    parts = longer.select("phrase", "n")
    best = promising(parts)
    missing = best.filter("missing IS NOT NULL").select("missing").distinct()
    if not missing.isEmpty():
        wanted = marks_of(spark, missing.select(run_key("missing").alias("key")))
        more = count_runs(texts, frequent, range(3, MOST_WORDS),
                          lambda held, at, keys: tables.in_marks(keys.view(np.int64), wanted.value))
        best = promising(parts.union(more.select("phrase", "n")).distinct())

    inner = longer.withColumn("at", F.explode(F.lit([1, 2]))).select(
        F.slice("phrase", F.col("at"), F.size("phrase") - 1).alias("phrase"), F.col("n").alias("most"))
    absorbed = inner.groupBy("phrase").agg(F.max("most").alias("most"))
    reached = open_pairs.filter("score >= least").select(FOUND).union(best.select(FOUND))
    return materialize(reached.join(absorbed, "phrase", "left").filter(
        f"most IS NULL OR 100 * most < {ABSORBED} * n").select(FOUND))


def limits_of(pairs: DataFrame, chosen: int) -> DataFrame:
    """For each language the bound that so many of its pairs reach; 0, which all reach, if it has fewer.

    Bounds are whole numbers up to SCALE / 2, so the sorted rows of a language have a bounded number.
    """
    above = Window.partitionBy("lang").orderBy(F.desc("bound"))
    sizes = pairs.groupBy("lang", "bound").count().withColumn("reached", F.sum("count").over(above))
    return materialize(sizes.groupBy("lang").agg(
        F.coalesce(F.max(F.when(F.col("reached") >= chosen, F.col("bound"))), F.lit(0)).alias("least")))


def phrases(docs: DataFrame, best: int = BEST) -> DataFrame:
    """The best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts, with A to Z in lower case, are parted by stops and line breaks, and words by spaces and tabs. A phrase has 2 to
    MOST_WORDS words without a stop between them and occurs a >= LEAST_COUNT times, overlaps included. Its score is
    SCALE * a / (l + r), rounded down, with l and r the occurrences of its first words and of the rest, at the cut with
    the lowest score and of those the earliest. Phrases inside a longer one that occurs at least ABSORBED % as often are
    left out. n counts all words of the language. Ranks follow score, a and then the phrase; ties do not share one.

    A null text has no words, and a null lang is UNKNOWN. Repeated rows count repeatedly. Languages without phrases, and
    so an empty table, give no rows. Only text and lang are read. Words are compared by 64-bit fingerprints.
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    counted = materialize(texts.mapInArrow(count_words, WORDS).groupBy("word", "lang", "text").agg(F.sum("n").alias("n")).filter(
        f"word IS NULL OR n >= {LEAST_COUNT}"))
    words = counted.filter("word IS NOT NULL")
    total = counted.filter("word IS NULL").agg(F.sum("n")).first()[0]
    frequent = spark.sparkContext.broadcast(frequent_cells(texts, total or 0))
    found = count_runs(texts, frequent, range(2, 3), lambda held, at, keys: np.ones(len(at), bool))
    pairs = scored(found, words.select(F.array("word").alias("phrase"), "n")).withColumn("first", F.col("phrase")[0])
    first = words.select(F.col("word").alias("first"), "lang", F.col("n").alias("begun"))
    pairs = materialize(pairs.join(first, "first").withColumn("bound", share("n", "begun + n")).select(*FOUND, "key", "bound"))

    settled, unsettled, chosen = [], pairs, FIRST_GROWN * best
    while not unsettled.isEmpty():
        limits = limits_of(unsettled, chosen)
        survivors = grown(texts, frequent, words, pairs, limits)
        enough = materialize(limits.join(survivors.groupBy("lang").count(), "lang", "left").filter(
            f"least = 0 OR count >= {best}").select("lang"))
        settled.append(survivors.join(F.broadcast(enough), "lang", "left_semi"))
        unsettled = unsettled.join(F.broadcast(enough), "lang", "left_anti")
        chosen *= MORE_GROWN

    survivors = spark.createDataFrame([], pairs.select(FOUND).schema)
    for part in settled:
        survivors = survivors.union(part)
    spelled = survivors.select("*", F.posexplode("phrase").alias("at", "word")).join(words.select("word", "text"), "word").groupBy(FOUND).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda w: w["text"]), " ").alias("spelled"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "spelled"))
    totals = counted.filter("word IS NULL").select("lang", F.col("n").alias("total"))
    return spelled.withColumn("rank", place).filter(F.col("rank") <= best).join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), F.col("spelled").alias("phrase"), F.col("n").alias("a"), "l", "r",
        F.col("total").alias("n"), "score")


def run_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language of the documents of `root`."""
    return phrases(tables.read(spark, root, "documents"))
