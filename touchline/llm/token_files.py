"""Token ids in compact binary files.

Ids are ranked by frequency over the whole corpus, so frequent tokens get small numbers. Each rank takes 0, 1, 2 or 4
bytes; two bits say how many, and the bits of four ranks fill one control byte. Control bytes and data bytes lie apart,
so a reader finds the place of every rank in a whole block by looking up its control bytes in a table.

A file is a sequence of blocks. A block is its length in 4 bytes, a head of six 8-byte numbers (file part, ids before the
block in that part, documents, ids, control bytes, data bytes), the documents' ids and sizes as 8-byte numbers, the
control bytes, the data bytes and a line feed. All numbers are little-endian. The ranks lie beside the files as a table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from touchline.llm import tables
from touchline.llm.words import LOWER, SPACED, pieces, separators, span_hashes, texts_of
from touchline.operators.merge import materialize
from touchline.session import work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
#: Closes every document.
END_ID = 1
#: A block is closed once it has so many bytes, and a file once it has so many blocks.
BLOCK_BYTES, FILE_BLOCKS = 1 << 20, 64
#: Memory for the words that a worker remembers; it then starts anew.
REMEMBERED_BYTES = 64 << 20
#: ASCII letters, and the letters from U+00C0 up to U+012F with their distance to lower case. Such letters are called
#: plain: a tokenizer that normalises them changes only their case.
ASCII_LETTERS = np.array([i < 128 and chr(i).isalpha() for i in range(256)])
WIDE_LETTERS = np.array([i < 0x130 and chr(i).isalpha() for i in range(0xC0, 0x140)])
WIDE_SHIFTS = np.array([ord(chr(i).lower()) - i if i < 0x130 else 0 for i in range(0xC0, 0x140)], np.uint8)
#: Texts are cut between a plain letter and one of these. No token and no special token's name joins the two.
STOPS = ~separators("!\"#$%&'()*+,-./:;?@[]")
#: What the vocabulary adds to tokens that close a word.
WORD_END = "</w>"
#: Stands for a null document id.
NO_ID = -(1 << 63)

#: Data bytes by the two bits that announce them, and those of the four ranks of each control byte.
BYTES_OF = np.array([0, 1, 2, 4], np.uint8)
CONTROL_TABLE = BYTES_OF[np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3]


def packed(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes of a run of ranks; zeros that take no data fill up the last control byte."""
    full = np.zeros(-(-len(ranks) // 4) * 4, np.uint32)
    full[: len(ranks)] = ranks
    codes = (full > 0).astype(np.uint8) + (full > 0xFF) + (full > 0xFFFF)
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) < BYTES_OF[codes][:, None]
    return control.tobytes(), full.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpacked(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The ranks of a run, with the zeros that filled up control bytes."""
    sizes = CONTROL_TABLE[control].reshape(-1)
    used = np.arange(4) < sizes[:, None]
    full = np.zeros((len(sizes), 4), np.uint8)
    full[used] = data
    return full.view("<u4").reshape(-1)


def letters_in(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of a UTF-8 text belong to plain letters, and what to add to each byte for lower case."""
    letters, shift = ASCII_LETTERS[data], LOWER[data] - data
    lead = np.flatnonzero((data == 0xC3) | (data == 0xC4))
    code = ((data[lead] & 7) - 3 << 6) + (data[lead + 1] & 0x3F)
    letters[lead] = letters[lead + 1] = WIDE_LETTERS[code]
    shift[lead + 1] = WIDE_SHIFTS[code]
    return letters, shift


class WordEncoder:
    """Token ids of whole texts for tokenizers that ignore white space and case, encoding each distinct word once."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        # For lower-case words of plain letters, which no normaliser changes and no pattern splits.
        self.letters_only = Tokenizer(tokenizer.model)
        self.letters_only.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        self.closing = np.zeros(tokenizer.get_vocab_size(), bool)
        self.closing[[i for token, i in tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        """Known words are sorted by fingerprint; the ids of word i are `pool[begins[i]:begins[i] + sizes[i]]`."""
        self.keys, self.pool = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begins, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, plain: np.ndarray) -> None:
        """Encodes new words. The plain ones are encoded as one text, in which each ends with its closing token."""
        sizes = ends[plain] - starts[plain] + 1
        stops = np.cumsum(sizes)
        text = data[np.minimum(np.arange(sizes.sum()) + np.repeat(starts[plain] - stops + sizes, sizes), len(data) - 1)]
        text[stops - 1] = ord(" ")
        ids = np.array(self.letters_only.encode_batch_fast([text.tobytes().decode()], add_special_tokens=False)[0].ids, np.uint32)
        closes = np.flatnonzero(self.closing[ids]) + 1
        if len(closes) != len(stops):
            raise ValueError("the tokenizer does not close each word with a token of its own")
        others = [data[a:b].tobytes().decode() for a, b in zip(starts[~plain].tolist(), ends[~plain].tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        sizes = np.concatenate([np.diff(closes, prepend=0), np.array([len(x) for x in found], np.int64)])
        keys = np.concatenate([self.keys, keys[plain], keys[~plain]])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.begins = np.concatenate([self.begins, len(self.pool) + np.cumsum(sizes) - sizes])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.pool = np.concatenate([self.pool, ids, np.array([i for x in found for i in x], np.uint32)])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and where each text's ids begin; a null text has none."""
        data, offsets = texts_of(texts)
        if not len(data):
            return np.zeros(0, np.uint32), offsets
        inside = SPACED[data]
        letters, shift = letters_in(data)
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | letters[:-1] & STOPS[data[1:]]
        filled = offsets[:-1][np.diff(offsets) > 0]
        opens[filled] = inside[filled]
        starts = np.flatnonzero(opens)
        ends = np.flatnonzero(inside & np.append(opens[1:] | ~inside[1:], True)) + 1
        # Only words of letters alone change their case here, since names of special tokens have one.
        strange = np.flatnonzero(inside & ~letters)
        plain = np.ones(len(starts), bool)
        plain[np.searchsorted(starts, strange, side="right") - 1] = False
        upper = np.flatnonzero(shift)
        upper = upper[plain[np.searchsorted(starts, upper, side="right") - 1]]
        data = data.copy()
        data[upper] += shift[upper]

        keys, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if self.pool.nbytes + 24 * len(self.keys) > REMEMBERED_BYTES:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        self.learn(keys[new], data, starts[first[new]], ends[first[new]], plain[first[new]])
        at = np.searchsorted(self.keys, keys)[which]
        sizes = self.sizes[at]
        until = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.pool[np.arange(until[-1]) + np.repeat(self.begins[at] - until[:-1], sizes)]
        return ids, until[np.searchsorted(starts, offsets)]


def word_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id and `ids` (unsigned 32-bit little-endian numbers) of each document, closed by END_ID.

    The ids are those of the tokenizer on the whole text without added special tokens; a null text is empty. The
    tokenizer must ignore white space and case, as the one of TOKENIZER_FILE does. Other columns than doc_id and text are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = WordEncoder(tokenizer)
        for piece in pieces(batches, "text"):
            ids, first = encoder(piece["text"])
            closed = np.insert(ids, first[1:], END_ID).astype("<u4")
            bounds = 4 * (first + np.arange(len(first)))
            yield pa.record_batch([piece["doc_id"].cast(pa.int64()), pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(piece), [None, pa.py_buffer(bounds), pa.py_buffer(closed)]).cast(pa.binary())],
                ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for value in batch["ids"]:
            found = np.bincount(np.frombuffer(value.as_buffer(), "<u4"), minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
    used = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "n"])


def write_tokens(tokens: DataFrame, path: str) -> None:
    """Writes documents (doc_id, ids) as files below `path`/ids, in ascending order of doc_id, and `path`/ranks.

    A null doc_id comes first; documents that share an id are all written, in no fixed order. `tokens` is read twice. Its
    ids are a vocabulary's, so the table of ranks has a bounded size.
    """
    spark = tokens.sparkSession
    counts = tokens.select("ids").mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.orderBy(F.desc("n"), "id").coalesce(1).write.parquet(f"{path}/ranks")
    ids = ranked_ids(spark, path)
    ranks = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    ranks[ids] = np.arange(len(ids))
    shared = spark.sparkContext.broadcast(ranks)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                own = np.frombuffer(value.as_buffer(), "<u4")
                rows.append((NO_ID if doc_id is None else doc_id, len(own), *packed(shared.value[own])))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, (
                pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["doc_id", "size", "control", "data"])

    small = tokens.mapInArrow(pack, "doc_id long, size long, control binary, data binary")
    small.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(format_blocks, "block binary").select(
        F.col("block").cast("string")).write.option("lineSep", "\n").option("maxRecordsPerFile", FILE_BLOCKS).text(f"{path}/ids")


def format_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins documents, which come in order, to blocks. A document is never split."""
    part, before, held, size = TaskContext.get().partitionId(), 0, [], 0

    def block() -> pa.RecordBatch:
        ids, sizes, controls, data = zip(*held)
        control, data = b"".join(controls), b"".join(data)
        head = np.array([part, before, len(ids), sum(sizes), len(control), len(data), *ids, *sizes], "<i8").tobytes()
        body = head + control + data
        return pa.record_batch([pa.array([len(body).to_bytes(4, "little") + body], pa.binary())], ["block"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            held.append(row)
            size += 16 + len(row[2]) + len(row[3])
            if size >= BLOCK_BYTES:
                yield block()
                before, held, size = before + sum(r[1] for r in held), [], 0
    if held:
        yield block()


def ranked_ids(spark: SparkSession, path: str) -> np.ndarray:
    """The token ids of a folder of token files, most frequent first."""
    return spark.read.parquet(f"{path}/ranks").toPandas().sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy()


def documents_in(content: bytes, ids: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Each document of a file: part, ids before it in that part, doc_id and token ids."""
    at = 0
    while at < len(content):
        end = at + 4 + int.from_bytes(content[at : at + 4], "little")
        part, before, n, total, controls, data = np.frombuffer(content, "<i8", 6, at + 4).tolist()
        doc_ids, sizes = np.frombuffer(content, "<i8", 2 * n, at + 52).reshape(2, n)
        body = at + 52 + 16 * n
        if content[end : end + 1] != b"\n" or body + controls + data != end or sizes.sum() != total:
            raise ValueError("a block of token ids is damaged")
        ranks = unpacked(np.frombuffer(content, np.uint8, controls, body), np.frombuffer(content, np.uint8, data, body + controls))
        first = np.cumsum(sizes + -sizes % 4) - (sizes + -sizes % 4)
        for doc_id, start, size in zip(doc_ids.tolist(), first.tolist(), sizes.tolist()):
            yield part, before, doc_id, ids[ranks[start : start + size]]
            before += size
        at = end + 1


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files below `path` hold: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    shared = spark.sparkContext.broadcast(ranked_ids(spark, path))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = [(part, before, None if doc_id == NO_ID else doc_id, len(own), zlib.crc32(own.astype("<u4").tobytes()))
                        for part, before, doc_id, own in documents_in(content.as_py(), shared.value)]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 5)],
                                      ["part", "before", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(f"{path}/ids").select("content")
    found = materialize(files.mapInArrow(describe, "part long, before long, doc_id long, n_tokens long, ids_crc32 long"))
    # One row per part of the output, which are as many as the tasks that wrote it.
    sizes = found.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    return found.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition from a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of the documents of `root` to files and lists what the files hold."""
    path = work_dir(spark, "token-files")
    write_tokens(materialize(word_tokens(tables.read(spark, root, "documents"), tokenizer_json())), path)
    return token_index(spark, path)
