"""Finding passages of a benchmark inside documents.

A benchmark item is cut into windows of consecutive words. A window can only occur where its rarest shingle occurs, so
that shingle is the one token of the window that has to be joined. Each match is then held to the document's bounds
and compared word by word. Documents send only the surroundings of matching shingles; a bit table of fixed size tells
them which shingles may match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.llm.words import ALPHANUMERIC, SMALL_PIECE_BYTES, Words, pieces, runs, words_of
from touchline.operators.merge import materialize

WINDOW_WORDS = 10
#: Words of a shingle; windows with fewer words are one shingle.
SHINGLE_WORDS = 3
#: Bits of the table that marks wanted shingles. It is 2 MB whatever the benchmark's size; a fuller one lets more through.
TABLE_BITS = 24


def joined(words: Words, start: int, end: int) -> str:
    return " ".join(bytes(words.data[a:b]).decode() for a, b in zip(words.starts[start:end], words.ends[start:end]))


def item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every item with each of its shingles."""
    for piece in pieces(batches, "text", SMALL_PIECE_BYTES):
        words = words_of(piece["text"], ALPHANUMERIC, lower=True)
        rows = []
        for d, item in enumerate(piece["item_id"].to_pylist()):
            span = words.document(d)
            size = min(WINDOW_WORDS, span.stop - span.start)
            width = min(SHINGLE_WORDS, size)
            shingles = runs(words.hashes[span], width).view(np.int64).tolist() if size else []
            for start in range(span.stop - span.start - size + 1) if size else ():
                text = joined(words, span.start + start, span.start + start + size)
                rows += [(item, text, size, width, k, shingles[start + k]) for k in range(size - width + 1)]
        columns = list(zip(*rows)) or [()] * 6
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
            pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()))],
            ["item_id", "passage", "size", "width", "offset", "shingle"])


def marked(shingles: DataFrame) -> np.ndarray:
    """A table of 2**TABLE_BITS flags, eight to a byte: set where the top bits of a shingle point."""
    cells = shingles.select(F.shiftrightunsigned("shingle", 64 - TABLE_BITS).alias("cell")).distinct()
    found = cells.groupBy(F.shiftright("cell", 3).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1, int(cell % 8))")).alias("flags")).toArrow()
    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    table[found["at"].to_numpy()] = found["flags"].to_numpy()
    return table


def positions(words: Words, flags: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first words of all shingles of `width` words that may be wanted, and the shingles."""
    shingles = runs(words.hashes, width)
    at = np.flatnonzero(flags[shingles >> np.uint64(64 - TABLE_BITS)])
    at = at[at + width <= words.first[np.searchsorted(words.first, at, side="right")]]
    return at, shingles[at].view(np.int64)


def counting(widths: list[int], table):
    """Counts the wanted shingles of each run of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(table.value, bitorder="little").view(bool)
        for piece in pieces(batches, "text", SMALL_PIECE_BYTES):
            words = words_of(piece["text"], ALPHANUMERIC, lower=True)
            for width in widths:
                found, n = np.unique(positions(words, flags, width)[1], return_counts=True)
                yield pa.record_batch([pa.array(found), pa.array(n)], ["shingle", "n"])

    return count


MATCH = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("base", pa.int32()), ("around", pa.list_(pa.string()))])


def matching(widths: list[int], table):
    """For each document its number of words and, for each wanted shingle, the words around it."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = np.unpackbits(table.value, bitorder="little").view(bool)
        for piece in pieces(batches, "text", SMALL_PIECE_BYTES):
            words = words_of(piece["text"], ALPHANUMERIC, lower=True)
            matches: list[list[dict]] = [[] for _ in range(len(piece))]
            for width in widths:
                at, shingles = positions(words, flags, width)
                owners = np.searchsorted(words.first, at, side="right") - 1
                for start, shingle, d in zip(at.tolist(), shingles.tolist(), owners.tolist()):
                    first, last = int(words.first[d]), int(words.first[d + 1])
                    base, end = max(first, start - WINDOW_WORDS), min(last, start + WINDOW_WORDS)
                    matches[d].append({"shingle": shingle, "at": start - first, "base": base - first,
                                       "around": joined(words, base, end).split(" ")})
            yield pa.record_batch(
                [piece["doc_id"], piece["text_key"], pa.array(np.diff(words.first)),
                 pa.array(matches, pa.list_(MATCH))], ["doc_id", "text_key", "n_words", "matches"])

    return match


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, items (sorted ids), text_key.

    Words are runs of letters, digits and non-ASCII characters, with A to Z in lower case. A window is WINDOW_WORDS
    consecutive words of an item, or the whole of a shorter one. `n_hit` counts the document's words that lie in any
    occurrence of a window. Null texts have no words, items without words match nothing, and items without an id
    count towards `n_hit` only. Repeated rows and items change nothing.
    """
    spark = docs.sparkSession
    windows = materialize(benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        item_windows, "item_id string, passage string, size int, width int, offset int, shingle long"))
    widths = sorted(r.width for r in windows.select("width").distinct().collect())
    texts = docs.select("doc_id", tables.fingerprint().alias("text_key"), "text")

    counts = texts.select("text").mapInArrow(
        counting(widths, spark.sparkContext.broadcast(marked(windows))), "shingle long, n long")
    counts = counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    rarity = Window.partitionBy("passage").orderBy("n", "shingle", "offset")
    passages = windows.drop("item_id").distinct().join(counts, "shingle").withColumn(
        "place", F.row_number().over(rarity)).filter("place = 1").drop("place", "n")
    passages = materialize(passages)

    found = materialize(texts.mapInArrow(
        matching(widths, spark.sparkContext.broadcast(marked(passages))),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_key long, n_words long, "
        "matches array<struct<shingle: long, at: int, base: int, around: array<string>>>"))
    hits = found.select("text_key", "n_words", F.inline("matches")).join(passages, "shingle").withColumn(
        "start", F.col("at") - F.col("offset")).filter("start >= 0 AND start + size <= n_words")
    hits = hits.filter("array_join(slice(around, start - base + 1, size), ' ') = passage")
    items = windows.select("item_id", "passage").distinct()
    covered = F.expr("""aggregate(array_sort(collect_set(struct(start, start + size AS end))),
        struct(0 AS upto, 0L AS n),
        (so_far, w) -> struct(greatest(so_far.upto, w.end) AS upto,
                              so_far.n + greatest(0, w.end - greatest(so_far.upto, w.start)) AS n),
        so_far -> so_far.n)""")
    hits = hits.join(items, "passage").groupBy("text_key").agg(
        covered.alias("n_hit"), F.sort_array(F.collect_set("item_id")).alias("items"))
    return found.drop("matches").join(hits, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_key")


def run_contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Marks the documents of `root` that contain passages of its benchmark."""
    found = contaminated_documents(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
