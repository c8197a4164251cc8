"""Byte-pair encoding that encodes text shared by documents once.

A rolling hash over the last bytes cuts each text into short chunks, so equal passages are cut alike wherever they
stand. A worker encodes and decodes each distinct chunk once and puts documents together from the results. A tokenizer
might merge across a cut, so each kind of joint is tried out by encoding its two sides apart and together; where the
results differ, the cut is dropped and the joined chunks are encoded again as one.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import tables
from touchline.llm.words import ALPHANUMERIC, SMALL_PIECE_BYTES, SPACED, mixed, pieces, span_hashes, texts_of

TOKENIZER_FILE = "byte_bpe_50k.json"
#: At one in so many word ends the rolling hash makes no cut.
UNCUT = 64
#: Memory for the distinct chunks that a worker remembers; it then starts anew.
REMEMBERED_BYTES = 64 << 20


#: Bytes as they count for the kind of a joint: the letters and the digits of ASCII are alike.
ALIKE = np.array([ord("a" if chr(i).islower() else "A" if chr(i).isupper() else "0") if i < 128 and chr(i).isalnum()
                  else i for i in range(256)])
#: Letters and digits of ASCII, and its punctuation: a word may end between the two.
ALNUM = np.array([i < 128 and chr(i).isalnum() for i in range(256)])
MARKS = SPACED & ~ALPHANUMERIC & (np.arange(256) > 32)


def binaries(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.LargeBinaryArray:
    """The runs of `data` between offsets."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def joined(runs: pa.LargeBinaryArray, rows: np.ndarray) -> tuple[pa.Buffer, np.ndarray]:
    """The chosen runs one after the other, and their offsets."""
    chosen = runs.take(pa.array(rows))
    _, offsets, data = chosen.buffers()
    return data or pa.py_buffer(b""), np.frombuffer(offsets, np.int64, len(rows) + 1) if len(rows) else np.zeros(1, np.int64)


class ChunkEncoder:
    """Encodes and decodes texts chunk by chunk with the results of Tokenizer.encode and decode on whole texts."""

    def __init__(self, tokenizer: Tokenizer, uncut: int = UNCUT):
        self.tokenizer, self.uncut = tokenizer, np.uint64(uncut)
        self.joints: dict[int, bool] = {}
        self.sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, i in tokenizer.get_vocab().items():
            self.sizes[i] = len(token)
        #: Neighbouring bytes in the names of added tokens, which are never cut.
        self.bound = np.zeros((256, 256), bool)
        for token in tokenizer.get_added_tokens_decoder().values():
            name = np.frombuffer(token.content.encode(), np.uint8)
            self.bound[name[:-1], name[1:]] = True
        self.forget()

    def forget(self) -> None:
        """Known chunks are sorted by fingerprint; chunk i has the token ids `ids[rows[i]]` and decodes to `decoded[rows[i]]`."""
        self.keys, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids = self.decoded = pa.array([], pa.large_binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)

    def agrees(self, data: np.ndarray, cut: int, begin: int, end: int) -> bool:
        """Whether the texts on both sides of a cut encode and decode alike apart and together."""
        left = bytes(data[max(begin, cut - 8) : cut]).decode(errors="ignore")
        right = bytes(data[cut : min(end, cut + 8)]).decode(errors="ignore")
        ids = self.encode([left + right, left, right])
        texts = self.decode(ids)
        return ids[0] == ids[1] + ids[2] and texts[0] == texts[1] + texts[2]

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where chunks begin, and the end of the data; every text begins a chunk."""
        inside = SPACED[data]
        ends = np.flatnonzero(inside[:-1] & ~inside[1:] | ALNUM[data[:-1]] & MARKS[data[1:]]) + 1
        ends = ends[~self.bound[data[ends - 1], data[ends]]]
        near = [data[np.clip(ends + k, 0, len(data) - 1)].astype(np.int64) for k in range(-3, 4)]
        last = near[0] << 16 | near[1] << 8 | near[2]
        chosen = (mixed(last.view(np.uint64)) % self.uncut != 0) & ~np.isin(ends, offsets)
        near = [ALIKE[x] for x in near]
        # A joint's kind is the characters around it. Behind a character that may itself be space, a run of
        # spaces can join up with it, and such a cut is dropped untested.
        wide = near[2] >= 128
        kinds = np.where(wide, near[0] << 16 | near[1] << 8 | near[2], near[2]) << 32 | near[3] << 24 | near[4] << 16
        kinds |= np.where(near[4] >= 128, near[5] << 8 | near[6], 0)
        chosen &= ~wide | inside[np.minimum(ends + 1, len(data) - 1)]
        ends, kinds = ends[chosen], kinds[chosen]
        known, first, which = np.unique(kinds, return_index=True, return_inverse=True)
        for kind, at in zip(known.tolist(), ends[first].tolist()):
            if kind not in self.joints:
                text = int(np.searchsorted(offsets, at, side="right"))
                self.joints[kind] = self.agrees(data, at, int(offsets[text - 1]), int(offsets[text]))
        good = np.array([self.joints[kind] for kind in known.tolist()], bool)
        return np.sort(np.concatenate([ends[good[which]], np.unique(offsets)]), kind="stable")

    def learn(self, keys: np.ndarray, chunks: pa.LargeBinaryArray, plain: np.ndarray) -> None:
        """Encodes and decodes new chunks, the plain ones as one text in which their sizes tell whose token is whose.

        Where that text does not come back from its tokens, or a token spans two chunks, each chunk is handled alone.
        """
        data, stops = joined(chunks, np.flatnonzero(plain))
        text = data.to_pybytes().decode()
        ids = np.array(self.encode([text])[0], np.int32)
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        bounds = np.searchsorted(ends, stops)
        if text and (self.decode([ids.tolist()]) != [text] or ends[-1] != stops[-1] or (ends[bounds] != stops).any()):
            return self.learn(keys, chunks, np.zeros(len(keys), bool))
        others = self.encode([c.decode() for c in chunks.filter(pa.array(~plain)).to_pylist()])
        at = np.searchsorted(self.keys, keys)
        rows = np.empty(len(keys), np.int64)
        rows[np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])] = len(self.ids) + np.arange(len(keys))
        self.keys, self.rows = np.insert(self.keys, at, keys), np.insert(self.rows, at, rows)
        self.ids = pa.concat_arrays([self.ids, binaries(4 * bounds, ids), pa.array(
            [np.array(x, np.int32).tobytes() for x in others], pa.large_binary())])
        self.decoded = pa.concat_arrays([self.decoded, binaries(stops, data), pa.array(
            [x.encode() for x in self.decode(others)], pa.large_binary())])

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The token ids of each text and the texts decoded from them."""
        data, offsets = texts_of(texts)
        cuts = self.cuts(data, offsets) if len(data) else offsets[:1]
        keys, first, which = np.unique(
            span_hashes(data, cuts[:-1], cuts[1:]), return_index=True, return_inverse=True)
        if self.ids.nbytes + self.decoded.nbytes + 16 * len(self.keys) > REMEMBERED_BYTES:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        starts, ends = cuts[first[new]], cuts[first[new] + 1]
        if len(starts):
            # In a row of plain chunks each begins with space and ends with a character that is surely none. Characters
            # outside ASCII that are space have two bytes and begin with 0xC2, or three and begin with 0xE1 to 0xE3.
            last, second, third = (data[np.maximum(ends - k, starts)] for k in (1, 2, 3))
            closed = np.where(last < 128, SPACED[last], (second > 0xC2) | (second < 0xC0) & (third > 0xE3))
            self.learn(keys[new], binaries(cuts, data).take(pa.array(first[new])), ~SPACED[data[starts]] & closed)

        rows = self.rows[np.searchsorted(self.keys, keys)][which]
        at = np.searchsorted(cuts, offsets)
        ids, ends = joined(self.ids, rows)
        decoded, stops = joined(self.decoded, rows)
        return (pa.ListArray.from_arrays((ends[at] // 4).astype(np.int32), pa.array(np.frombuffer(ids, np.int32))),
                pa.StringArray.from_buffers(len(texts), pa.py_buffer(stops[at].astype(np.int32)), decoded))


def encoded(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Adds to each document its token `ids` and `decoded`, the text made from them.

    The ids are those of the tokenizer on the whole text without added special tokens; a null text is empty. Other
    columns than doc_id and text are left out. Rows are handled one by one, so order and repeats do not matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = ChunkEncoder(tokenizer)
        for piece in pieces(batches, "text", SMALL_PIECE_BYTES):
            yield pa.record_batch([piece["doc_id"], *encoder(piece["text"])], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's definition from a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def run_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes and decodes the documents of `root` and returns counts and digests of the outcome."""
    return encoded(tables.read(spark, root, "documents"), tokenizer_json()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
