"""Removing passages that an earlier document, or the same one further up, already has.

Every run of WINDOW_WORDS words holds an anchor: the short run of words in it whose fingerprint is smallest. Equal
windows have equal anchors, so documents are joined on anchors. An anchor's match extends both ways over all windows
that chose it; where the extended stretches differ, their windows are compared one by one. Overlapping windows that
occurred earlier add up to the longest repeats, which are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.llm.words import SLICE_BYTES, Words, mixed, pieces, powers, runs, words_of
from touchline.operators.merge import materialize

WINDOW_WORDS = 20
ANCHOR_WORDS = 5
#: A place packs the windows of a stretch (4 bits) below its first word (31 bits); a document's key comes on top.
COUNT_BITS, KEY_SHIFT, KEY_BITS = 5, 36, 27


def windows_of(words: Words) -> np.ndarray:
    """The first words of all windows, none of which crosses from one document to the next."""
    starts = np.arange(max(0, len(words.hashes) - WINDOW_WORDS + 1))
    return starts[starts + WINDOW_WORDS <= np.repeat(words.first[1:], np.diff(words.first))[: len(starts)]]


def stretches(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows with one anchor: first window, number of windows, anchor and the whole run's words."""
    starts = windows_of(words)
    grams = runs(words.hashes, ANCHOR_WORDS)
    if not len(starts):
        return starts, starts, grams[:0], grams[:0]
    low = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    width, choices = 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while 2 * width <= choices:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    anchors = (np.minimum(low[starts], low[starts + choices - width]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(starts)))
    begins = starts[first]
    ends = begins + counts + WINDOW_WORDS - 1
    n = len(words.hashes)
    up, down = powers(SLICE_BYTES if n <= SLICE_BYTES else 1 << n.bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up[:n])])
    whole = mixed((sums[ends] - sums[begins]) * down[begins] + counts.astype(np.uint64))
    return begins, counts, grams[anchors[first]], whole


def packed(piece: pa.RecordBatch, words: Words, begins: np.ndarray, counts: np.ndarray | int) -> tuple[pa.Array, pa.Array]:
    """The document of each stretch and its place there."""
    owners = np.searchsorted(words.first, begins, side="right") - 1
    places = np.asarray(piece["key"])[owners] << KEY_SHIFT | (begins - words.first[owners]) << COUNT_BITS | counts
    return piece["doc_id"].take(pa.array(owners)), pa.array(places)


def find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        words = words_of(piece["text"])
        begins, counts, anchors, whole = stretches(words)
        yield pa.record_batch([*packed(piece, words, begins, counts), pa.array(anchors.view(np.int64)), pa.array(whole.view(np.int64))],
                              ["doc_id", "place", "anchor", "stretch"])


def spread(places: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window of the places listed for each document of a piece, counted from the piece's first word."""
    sizes = np.asarray(places.value_lengths().fill_null(0))
    values = np.asarray(places.flatten())
    counts = values & (1 << COUNT_BITS) - 1
    begins = (values >> COUNT_BITS & (1 << KEY_SHIFT - COUNT_BITS) - 1) + np.repeat(first[:-1], sizes)
    return begins, counts


def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the listed stretches, each with its words' fingerprint."""
    for piece in pieces(batches, "text"):
        words = words_of(piece["text"])
        begins, counts = spread(piece["places"], words.first)
        starts = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        yield pa.record_batch([*packed(piece, words, starts, 1), pa.array(runs(words.hashes, WINDOW_WORDS)[starts].view(np.int64))],
                              ["doc_id", "place", "window"])


def remove_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops the words of the listed windows and joins the others with spaces."""
    for piece in pieces(batches, "text"):
        words = words_of(piece["text"])
        begins, counts = spread(piece["places"], words.first)
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, begins, 1)
        np.add.at(edges, begins + counts + WINDOW_WORDS - 1, -1)
        kept = np.cumsum(edges)[:-1] == 0
        raw, texts = words.data.tobytes(), []
        for d in range(len(piece)):
            span = words.document(d)
            texts.append(b" ".join([raw[a:b] for a, b in zip(
                words.starts[span][kept[span]].tolist(), words.ends[span][kept[span]].tolist())]))
        left = np.concatenate([[0], np.cumsum(kept)])[words.first]
        n = np.diff(words.first)
        yield pa.record_batch([piece["doc_id"], pa.array(n), pa.array(n - np.diff(left)), pa.array(texts, pa.binary()).cast(pa.string())],
                              ["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and the text `kept`, its words joined by single spaces.

    A word goes if it lies in a window whose words also start earlier: in a document with a smaller id, or further up in
    the same one. Rows that share an id but not a text are ordered by fingerprint, and repeated rows are treated alike.
    Words are separated by ASCII white space and compared by 64-bit fingerprints. A null text has none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.shiftrightunsigned(tables.fingerprint(), 64 - KEY_BITS).alias("key"), "text")
    found = texts.mapInArrow(find_stretches, f"doc_id {kind}, place long, anchor long, stretch long")
    alike = Window.partitionBy("anchor")
    at = F.struct("doc_id", "place")
    first = F.first(at).over(Window.partitionBy("anchor", "stretch").orderBy("doc_id", "place"))
    seeds = found.select("*", (F.min("stretch").over(alike) != F.max("stretch").over(alike)).alias("differing")).select(
        "doc_id", "place", "differing", (at != first).alias("repeated"))
    seeds = materialize(seeds.filter("repeated OR differing"))

    def listed(places: DataFrame) -> DataFrame:
        return places.groupBy("doc_id", F.shiftright("place", KEY_SHIFT).alias("key")).agg(F.collect_list("place").alias("places"))

    windows = texts.join(listed(seeds.filter("NOT repeated")), ["doc_id", "key"]).mapInArrow(
        open_windows, f"doc_id {kind}, place long, window long")
    first = F.first(at).over(Window.partitionBy("window").orderBy("doc_id", "place"))
    repeated = windows.select("doc_id", "place", (at != first).alias("repeated")).filter("repeated")
    repeated = seeds.filter("repeated").select("doc_id", "place").union(repeated.select("doc_id", "place"))
    return texts.join(listed(repeated), ["doc_id", "key"], "left").mapInArrow(
        remove_words, f"doc_id {kind}, n_words long, n_removed long, kept string")


def run_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Removes repeated passages from the documents of `root` and describes what is left."""
    return without_repeats(tables.read(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
