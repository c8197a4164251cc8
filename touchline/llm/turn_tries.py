"""The trie of conversations that are rebuilt from the first turns of another one and their own later turns.

No rebuilt conversation is ever put together. Turns have fingerprints that multiply like numbers, so the fingerprint of
each beginning of a rebuilt conversation is the product over the borrowed turns times the product over the own ones.
Conversations with equal beginnings meet in a group by that fingerprint. Every group then compares the stored turns that
its members refer to; should two different turns ever meet, all is done again with other fingerprints.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm import tables
from touchline.operators.merge import materialize

#: Conversations whose ids share this quotient borrow from the first of them.
FAMILY = 5
#: A conversation borrows fewer turns than this.
MOST_BORROWED = 9
#: Fingerprints are numbers below this prime.
PRIME = (1 << 61) - 1
#: Children of one node beyond this share of all nodes are joined by broadcast, which at most as many parents need.
HOT_SHARE = 1000
#: Ids are hashed in texts of about this many characters.
CHUNK_CHARS = 1 << 16

Product = tuple[int, int]
#: The product over no turns.
NOTHING: Product = (1, 0)


def times(left: Product, right: Product) -> Product:
    """The product of two runs of turns, the second after the first: x -> (x * a + b) for each, one after the other."""
    return left[0] * right[0] % PRIME, (left[1] * right[0] + right[1]) % PRIME


def borrowed(conv_id: int) -> int:
    return crc32(str(conv_id).encode()) % MOST_BORROWED


def family(conv_id: Column) -> Column:
    """The conversation that others borrow from."""
    return conv_id - conv_id % FAMILY


def stored_turns(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation, numbered from 1: conv_id, place, role, text."""
    rows = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return materialize(rows.filter("conv_id is not null").select(
        "conv_id", F.row_number().over(order).alias("place"), "role", "text"))


MEMBERS = "conv_id long, depth int, up long, node long, source long, place int, bytes long, ends boolean"
MEMBER_TYPES = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("up", pa.int64()), ("node", pa.int64()),
                          ("source", pa.int64()), ("place", pa.int32()), ("bytes", pa.int64()), ("ends", pa.bool_())])


def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per beginning of each rebuilt conversation, from turns sorted by family, conversation and place.

    Of the turns before the current one, only those that a family borrows are remembered.
    """
    found: list[tuple] = []
    turns = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for base, members in groupby(turns, key=itemgetter(0)):
        lent: list[tuple] = []
        for conv_id, own in groupby(members, key=itemgetter(1)):
            taken = borrowed(conv_id)
            if conv_id == base:
                own = iter(own)
                lent = list(itertools.islice(own, MOST_BORROWED - 1))
                own = itertools.chain(lent, own)
            rest = (row for row in own if row[2] > taken)
            last = (conv_id, 0, None, 0, None, None, 0)
            product = NOTHING
            for depth, (_, source, place, factor, shift, size) in enumerate(itertools.chain(lent[:taken], rest), 1):
                found.append((*last, False))
                product = times(product, (factor, shift))
                last = (conv_id, depth, last[3], product[1], source, place, size)
                if len(found) >= 10_000:
                    yield batch_of(found)
                    found = []
            found.append((*last, True))
    yield batch_of(found)


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 8, MEMBER_TYPES.types)],
                           schema=MEMBER_TYPES)


def beginnings(turns: DataFrame, seed: int) -> DataFrame:
    """Every beginning of every rebuilt conversation, under the fingerprints that `seed` gives."""

    def number(k: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed + k), "role", "text"), F.lit(PRIME - 1)) + 1

    marked = turns.select(family(F.col("conv_id")).alias("base"), "conv_id", "place", number(0).alias("factor"),
                          number(1).alias("shift"), F.octet_length("text").cast("long").alias("size"))
    return materialize(marked.repartition("base").sortWithinPartitions("base", "conv_id", "place").mapInArrow(follow, MEMBERS))


def agree(turns: DataFrame, members: DataFrame) -> bool:
    """Whether all members of each group have the same last turn and come from one group.

    Groups that refer to a single stored turn have nothing to compare.
    """
    groups = members.filter("depth > 0").groupBy("depth", "node").agg(
        F.min("up").alias("up"), F.max("up").alias("other"), F.min(F.struct("source", "place")).alias("first"),
        F.max(F.struct("source", "place")).alias("last"))
    if not groups.filter("up <> other").isEmpty():
        return False
    shared = groups.filter("first <> last").select("depth", "node")
    references = members.select("depth", "node", F.col("source").alias("conv_id"), "place").distinct().join(
        shared, ["depth", "node"], "left_semi")
    said = F.struct("role", "text")
    return references.join(turns, ["conv_id", "place"]).groupBy("depth", "node").agg(
        F.min(said).alias("low"), F.max(said).alias("high")).filter("low <> high").isEmpty()


def verified_beginnings(conversations: DataFrame) -> DataFrame:
    turns = stored_turns(conversations)
    for seed in itertools.count(0, 2):
        members = beginnings(turns, seed)
        if agree(turns, members):
            return members


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the sorted ids of each node to texts of limited size."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (depth, node), ids in groupby(rows, key=itemgetter(0, 1)):
        names = (row[2] for row in ids)
        while part := list(itertools.islice(names, CHUNK_CHARS // 10)):
            yield pa.RecordBatch.from_pydict(
                {"depth": pa.array([depth], pa.int32()), "node": [node], "first": [part[0]], "ids": [",".join(map(str, part))]})


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (depth, node), parts in groupby(rows, key=itemgetter(0, 1)):
        digest = sha256(next(parts)[3].encode())
        for part in parts:
            digest.update(b"," + part[3].encode())
        yield pa.RecordBatch.from_pydict({"depth": pa.array([depth], pa.int32()), "node": [node], "ends_sha256": [digest.hexdigest()]})


def digests_of_ends(members: DataFrame) -> DataFrame:
    """A digest of the ids that end at each node. Many tasks share a node's ids; only hashing their texts is one's work."""
    ends = members.filter("ends").select("depth", "node", "conv_id")
    texts = ends.repartitionByRange("depth", "node", "conv_id").sortWithinPartitions("depth", "node", "conv_id").mapInArrow(
        joined_ids, "depth int, node long, first long, ids string")
    return texts.repartition("depth", "node").sortWithinPartitions("depth", "node", "first").mapInArrow(
        hashed_ids, "depth int, node long, ends_sha256 string")


def turn_trie(conversations: DataFrame) -> DataFrame:
    """One row per node of the trie of rebuilt conversations.

    A conversation c is rebuilt from the first h turns of conversation c - c % 5 (fewer if it has fewer, none if it is
    absent), with h = crc32 of the decimal c modulo 9, and its own turns after its first h. Turns are ordered by `turn`,
    nulls first, then by role and text; a null role or text is empty and repeated rows are repeated turns. Rows without a
    conv_id belong to no conversation and are left out. An empty table gives no rows. Other columns are ignored.

    Returned are conv_id, the smallest id below or at the node; depth; parent_conv_id, the parent's conv_id; n_convs,
    conversations that begin with the node; n_children; n_leaves, nodes without children in the subtree; saved_tokens,
    the sum over the subtree of (n_convs - 1) times the bytes of the last text; and ends_sha256, a digest of the ids of
    conversations that end there, ascending and joined by commas.
    """
    members = verified_beginnings(conversations)
    nodes = materialize(members.groupBy("depth", "node").agg(
        F.min("conv_id").alias("conv_id"), F.min("up").alias("up"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.count_if("ends").alias("n_ends")))

    # A subtree's nodes are, for each of its conversations, the later ones for which that conversation stands.
    own = nodes.select("conv_id", "depth", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    later = members.select("conv_id", "depth", "node").join(own, ["conv_id", "depth"], "left").select(
        "depth", "node", *(F.sum(F.coalesce(c, F.lit(0))).over(below).alias(c) for c in ("leaf", "saved")))
    subtrees = later.groupBy("depth", "node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up").alias("node")).agg(
        F.count("*").alias("n_children"))
    whole = materialize(nodes.join(subtrees, ["depth", "node"]).join(children, ["depth", "node"], "left").join(
        digests_of_ends(members), ["depth", "node"], "left").fillna(0, ["n_children"]).fillna(sha256().hexdigest(), ["ends_sha256"]))

    parents = whole.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.col("n_children") > whole.count() / HOT_SHARE
    few = F.broadcast(parents.filter(hot).drop("n_children").withColumnRenamed("parent_conv_id", "hot_parent"))
    marked = whole.join(few, ["depth", "up"], "left")
    others = parents.filter(~hot).drop("n_children")
    placed = marked.filter("hot_parent is null").drop("hot_parent").join(others, ["depth", "up"], "left").unionByName(
        marked.filter("hot_parent is not null").withColumnRenamed("hot_parent", "parent_conv_id"))
    return placed.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                         "n_leaves", "saved_tokens", "ends_sha256")


def run_turn_trie(spark: SparkSession, root: str) -> DataFrame:
    """The trie of the rebuilt conversations of `root`."""
    return turn_trie(tables.read(spark, root, "conversations"))
