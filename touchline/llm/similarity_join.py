"""Links between documents whose word shingles nearly agree, and the groups those links form.

All shingles get one global order, rare ones first. Two sets with a Jaccard similarity of THRESHOLD or more must share
a shingle among the first ones of both, so only those are joined. The order is also cut into fragments: a pair's
overlap is counted in each fragment on its own, and the counts are summed.

Pairs inside a large group of near copies are never all listed. Every document is first compared with the most typical
one among those it shares shingles with; once these links have formed groups, only pairs across groups are left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.llm.components import components
from touchline.llm.words import SMALL_PIECE_BYTES, SPACED, mixed, pieces, runs, words_of
from touchline.operators.merge import materialize

SHINGLE_WORDS = 5
#: Least similarity of linked documents, in hundredths.
THRESHOLD = 80
#: Shared first shingles beyond the first one that a pair must show before its sets are compared.
SPARE = 4
#: Joined rows between the documents around two centers above which those are described by one of the centers.
CROWDED = 300
#: Parts into which the order of all shingles is cut.
FRAGMENTS = 6
#: Counters for the frequency of shingles. Shingles that share one seem more frequent, which costs time and no links.
COUNTER_BITS, BLOCK_BITS = 24, 16


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, and where each text's shingles begin."""
    words = words_of(texts, SPACED, lower=True)
    shingles = runs(words.hashes, SHINGLE_WORDS)
    sizes = np.diff(words.first)
    owners = np.repeat(np.arange(len(texts)), sizes)
    whole = (np.arange(len(shingles)) + SHINGLE_WORDS <= words.first[owners[: len(shingles)] + 1])
    shingles, owners = shingles[whole], owners[: len(whole)][whole]
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    alone = [runs(words.hashes[words.document(d)], int(sizes[d]))[0] ^ np.uint64(sizes[d]) for d in short]
    shingles = np.concatenate([shingles, np.array(alone, np.uint64)])
    owners = np.concatenate([owners, short])
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each run of values modulo 2**64."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def set_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A fingerprint of each set that does not depend on the order of its shingles."""
    return mixed(sums(mixed(shingles), first)).view(np.int64)


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text", SMALL_PIECE_BYTES):
        shingles, first = shingle_sets(piece["text"])
        yield pa.record_batch([piece["doc_id"], piece["text_key"], pa.array(np.diff(first)), pa.array(set_keys(shingles, first))],
                              ["doc_id", "text_key", "n", "node"])


def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNTER_BITS, np.uint16)
    for piece in pieces(batches, "text", SMALL_PIECE_BYTES):
        cells, n = np.unique(shingle_sets(piece["text"])[0] >> np.uint64(64 - COUNTER_BITS), return_counts=True)
        counts[cells] = np.minimum(counts[cells] + n.astype(np.int64), 65535)
    # High and low bytes apart, as the high ones are nearly all zero and compress to nothing.
    blocks = counts.view(np.uint8).reshape(-1, 1 << BLOCK_BITS, 2).swapaxes(1, 2)
    yield pa.record_batch([pa.array(range(len(blocks)), pa.int32()), pa.array([zlib.compress(b.tobytes(), 1) for b in blocks])],
                          ["block", "counts"])


def add_counts(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up one block and keeps the counts on a scale of half powers of two."""
    total = np.zeros(1 << BLOCK_BITS)
    for batch in batches:
        for counts in batch["counts"].to_pylist():
            low, high = np.frombuffer(zlib.decompress(counts), np.uint8).reshape(2, -1).astype(np.int64)
            total += low + 256 * high
    levels = np.ceil(2 * np.log2(np.maximum(total, 1))).astype(np.uint8)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([levels.tobytes()])], ["block", "levels"])


def frequency_levels(texts: DataFrame) -> np.ndarray:
    """The level of every counter over all documents: 2**COUNTER_BITS bytes, whatever the number of documents."""
    blocks = texts.select("text").mapInArrow(count_shingles, "block int, counts binary")
    found = blocks.groupBy("block").applyInArrow(add_counts, "block int, levels binary").toPandas()
    levels = np.zeros((1 << COUNTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.uint8)
    for block, counts in zip(found["block"], found["levels"]):
        levels[block] = np.frombuffer(counts, np.uint8)
    return levels.reshape(-1)


def first_shingles(levels: Broadcast):
    """The shingles of each distinct set that have to be joined, each with its spot: place in the set's order << 32 | set size."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for piece in pieces(batches, "text", SMALL_PIECE_BYTES):
            shingles, first = shingle_sets(piece["text"])
            sizes, nodes = np.diff(first), set_keys(shingles, first)
            owners = np.repeat(np.arange(len(piece)), sizes)
            order = np.lexsort((shingles, levels.value[shingles >> np.uint64(64 - COUNTER_BITS)], owners))
            place = np.arange(len(shingles)) - np.repeat(first[:-1], sizes)
            needed = sizes - (sizes * THRESHOLD + 99) // 100 + 1
            fresh = np.array([not (k in met or met.add(k)) for k in nodes.tolist()], bool)
            chosen = (place < np.repeat(needed, sizes)) & np.repeat(fresh, sizes)
            owners = owners[chosen]
            yield pa.record_batch(
                [pa.array(shingles[order][chosen].view(np.int64)), pa.array(nodes[owners]), pa.array(place[chosen] << 32 | sizes[owners])],
                ["shingle", "node", "spot"])

    return select


def cut_sets(marks: Broadcast):
    """The shingles of each set by fragment, for the texts with a mark; a task returns each set once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            chosen = tables.in_marks(np.asarray(batch["text_key"]), marks.value)
            for piece in pieces([batch.filter(pa.array(chosen))], "text", SMALL_PIECE_BYTES):
                shingles, first = shingle_sets(piece["text"])
                nodes = set_keys(shingles, first)
                edges = np.array([(k << 64) // FRAGMENTS for k in range(1, FRAGMENTS)], np.uint64)
                cuts = np.concatenate([first[:-1, None], np.array(
                    [a + np.searchsorted(shingles[a:b], edges) for a, b in zip(first, first[1:])]).reshape(-1, FRAGMENTS - 1)], axis=1)
                bounds = np.append(cuts.reshape(-1), first[-1]).astype(np.int32)
                fresh = np.array([not (k in met or met.add(k)) for k in nodes.tolist()], bool)
                yield pa.record_batch(
                    [pa.array(np.repeat(nodes, FRAGMENTS)), pa.array(np.tile(np.arange(FRAGMENTS, dtype=np.int32), len(piece))),
                     pa.ListArray.from_arrays(bounds, pa.array(shingles.view(np.int64)))],
                    ["node", "fragment", "shingles"]).filter(pa.array(np.repeat(fresh, FRAGMENTS)))

    return cut


def similar(overlap: Column) -> Column:
    """Whether sets of n_a and n_b shingles with this overlap are similar enough."""
    return 100 * overlap >= THRESHOLD * (F.col("n_a") + F.col("n_b") - overlap)


def least_overlap() -> Column:
    """The smallest overlap with which sets of n_a and n_b shingles are similar enough."""
    return F.expr(f"({THRESHOLD} * (n_a + n_b) + {99 + THRESHOLD}) div {100 + THRESHOLD}")


def by_center(around: DataFrame, fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links and open pairs (a, b, n_a, n_b) between outsiders and the members around a center.

    `around` lists (center, node, member, n). Two sets can share no more than the smaller of their overlaps with the
    center, and what both add to it. So a pair is open only if these overlaps suffice, or with the shared additions do.
    """
    own, middle = (fragments.select(F.col("node").alias(x), "fragment", F.col("shingles").alias(y))
                   for x, y in (("node", "own"), ("center", "middle")))
    parts = materialize(around.join(own, "node").join(middle, ["center", "fragment"]).select(
        *around.columns, F.size("middle").alias("size"), F.size(F.array_intersect("own", "middle")).alias("common"),
        F.array_except("own", "middle").alias("added")))
    sets = materialize(parts.groupBy(*around.columns).agg(F.sum("size").alias("size"), F.sum("common").alias("common")))
    members = sets.filter("member").select("center", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("common").alias("common_b"))
    others = sets.filter("NOT member").select(
        "center", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("size").alias("n_b"), F.col("common").alias("common_a"))
    links = others.filter(similar(F.col("common_a"))).select("a", F.col("center").alias("b"))
    others = others.filter(~similar(F.col("common_a"))).drop("n_b")

    shared = F.least("common_a", "common_b")
    alike = ["center", "n_b", "common_b"]
    enough = others.join(members.select(alike).distinct(), "center").filter(shared >= least_overlap()).join(members, alike)
    added = parts.select("center", "node", "member", F.explode("added").alias("shingle"))
    a, b = (added.filter(F.col("member") == side).select("center", "shingle", F.col("node").alias(x)) for side, x in ((False, "a"), (True, "b")))
    both = a.join(b, ["center", "shingle"]).groupBy("center", "a", "b").count()
    both = both.join(others, ["center", "a"]).join(members, ["center", "b"]).filter(shared + F.col("count") >= least_overlap())
    columns = ["a", "b", "n_a", "n_b"]
    return links, enough.select(columns).union(both.select(columns))


def linked(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """The pairs (a, b, n_a, n_b) that are similar, by overlaps counted in each fragment and then summed.

    The first fragment is counted alone: most pairs share so little of it that the others cannot make up for it.
    """

    def counted(pairs: DataFrame, chosen: range) -> DataFrame:
        # Both joins have the same keys, so the sets are shuffled once for the two.
        part = fragments.filter(F.col("fragment").isin(list(chosen)))
        left, right = (part.select(F.col("node").alias(x), "fragment", F.col("shingles").alias(y)) for x, y in (("a", "left"), ("b", "right")))
        pairs = pairs.withColumn("fragment", F.explode(F.lit(list(chosen))))
        return pairs.join(left, ["a", "fragment"]).join(right, ["b", "fragment"]).select(
            *pairs.columns, F.size(F.array_intersect("left", "right")).alias("overlap"),
            F.least(F.col("n_a") - F.size("left"), F.col("n_b") - F.size("right")).alias("others")).distinct()

    first = counted(pairs, range(1)).filter(similar(F.col("overlap") + F.col("others")))
    first = materialize(first.select("a", "b", "n_a", "n_b", F.col("overlap").alias("begun")))
    total = counted(first, range(1, FRAGMENTS)).groupBy("a", "b", "n_a", "n_b", "begun").agg(F.sum("overlap").alias("overlap"))
    return total.filter(similar(F.col("overlap") + F.col("begun")))


def similarity_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links), text_key and
    group_key, which also tells groups without ids apart.

    Words are runs of characters other than ASCII white space, with A to Z in lower case. A text with fewer words than
    a shingle is one shingle; a null text or one without words has none and is linked with nothing. Rows that repeat an
    id are separate documents with that id. Shingles and sets are compared by 64-bit fingerprints.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", tables.fingerprint().alias("text_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = materialize(texts.mapInArrow(describe, f"doc_id {kind}, text_key long, n long, node long"))

    levels = spark.sparkContext.broadcast(frequency_levels(texts))
    entries = texts.select("text").mapInArrow(first_shingles(levels), "shingle long, node long, spot long")
    typical = F.first(F.struct("spot", "node")).over(Window.partitionBy("shingle").orderBy("spot", "node"))
    met = entries.withColumn("hub", typical).filter("node <> hub.node")

    def unpacked(spot: str) -> list[Column]:
        return [F.col(spot).bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("n"),
                F.shiftright(spot, 32).cast("int").alias("place")]

    joined = materialize(met.select("shingle", "node", *unpacked("spot"), F.struct(*unpacked("hub.spot"), "hub.node").alias("hub")))
    shared = joined.drop("hub").union(joined.select("shingle", "hub.node", "hub.n", "hub.place")).distinct()

    def fragments_of(nodes: DataFrame) -> DataFrame:
        """The shingles of the sets in `nodes.node`, which are cut up where their texts are read."""
        members = nodes.distinct().join(sets.groupBy("node").agg(F.min("text_key").alias("text_key")), "node")
        marks = spark.sparkContext.broadcast(tables.marks_of(members))
        return materialize(texts.select("text_key", "text").mapInArrow(
            cut_sets(marks), "node long, fragment int, shingles array<long>"))

    def compared(pairs: DataFrame) -> DataFrame:
        """The linked ones among the pairs."""
        pairs = materialize(pairs)
        nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
        return linked(pairs, fragments_of(nodes)).select("a", "b")

    near = joined.groupBy(
        F.col("hub.node").alias("a"), F.col("node").alias("b"), F.col("hub.n").alias("n_a"), F.col("n").alias("n_b")).count()
    # Two similar sets share at least this many of their first shingles; one hub may stand for only half of them.
    least = F.ceil((F.col("n_a") + F.col("n_b")) * THRESHOLD / (100 + THRESHOLD)) - F.greatest("n_a", "n_b") * THRESHOLD / 100
    near = near.filter(similar(F.least("n_a", "n_b")) & (2 * F.col("count") >= least))
    best = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("count"), "a")) == 1
    first = materialize(compared(near.withColumn("best", best).filter("best").drop("best", "count")))

    groups = components(first)
    centers = first.select(F.col("b").alias("node"), F.col("a").alias("center"))
    open_entries = shared.join(groups, "node", "left").join(centers, "node", "left").select(
        "shingle", "node", "n", "place", F.coalesce("component", "node").alias("component"), F.coalesce("center", "node").alias("center"))
    mixed_buckets = open_entries.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("shingle")
    open_entries = materialize(open_entries.join(mixed_buckets, "shingle").distinct())

    # Sets around one center that have a shingle at the same place and are equally large meet the same other sets.
    spot = ["center", "n", "place"]
    spots = open_entries.groupBy("shingle", "component", *spot).count()
    a, b = (spots.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in ("component", *spot, "count"))) for x in "ab")
    # Sets with the overlap `needed` share a shingle before either has fewer than that left, and SPARE further ones
    # for as many places more. Sets that meet by chance seldom share so many.
    needed = least_overlap()
    spare = F.least(F.lit(SPARE), needed - F.expr(f"({THRESHOLD} * greatest(n_a, n_b) + 99) div 100"))
    rest = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    meeting = materialize(a.join(b.withColumnRenamed("shingle", "met"), (F.col("shingle") == F.col("met")) & (F.col("component_a") < F.col("component_b")) & similar(
        F.least("n_a", "n_b")) & (rest >= needed - spare)).drop("met"))
    crowded = materialize(meeting.groupBy("center_a", "center_b").agg(
        F.sum(F.col("count_a") * F.col("count_b")).alias("rows"),
        F.when(F.max("count_a") > F.max("count_b"), F.col("center_a")).otherwise(F.col("center_b")).alias("middle")).filter(
        F.col("rows") > CROWDED).drop("rows"))

    across = meeting.join(crowded, ["center_a", "center_b"], "left_anti")
    for x in "ab":
        across = across.join(open_entries.select("shingle", F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in spot)),
                             ["shingle", *(f"{c}_{x}" for c in spot)])
    across = across.groupBy("a", "b", "n_a", "n_b").count().filter(F.col("count") > spare).drop("count")

    sides = F.array(*(F.struct(*(F.col(f"{c}_{x}").alias(c) for c in spot)) for x in "ab"))
    around = meeting.join(crowded, ["center_a", "center_b"]).select("shingle", "middle", F.explode(sides).alias("side")).select(
        "shingle", "middle", "side.*").distinct().join(open_entries, ["shingle", *spot])
    around = materialize(around.select(
        F.col("middle").alias("center"), "node", (F.col("center") == F.col("middle")).alias("member"), "n").distinct())
    direct, open_pairs = by_center(around, fragments_of(around.select("node").union(around.select("center"))))
    across = across.union(open_pairs).distinct()
    groups = components(first.union(compared(across)).union(direct))

    placed = materialize(sets.join(groups, "node", "left").withColumn(
        "group_key", F.when(F.col("n") > 0, F.coalesce("component", "node")).otherwise(F.col("text_key"))))
    smallest = placed.filter("n > 0").groupBy("group_key").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "group_key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("smallest")).otherwise(
            F.col("doc_id")).alias("component_id"), "text_key", "group_key")


def run_similarity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups the documents of `root` that are near copies of each other."""
    return similarity_groups(tables.read(spark, root, "documents"))
