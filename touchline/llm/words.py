"""Word fingerprints of whole record batches, computed with numpy on the UTF-8 bytes.

Words are maximal runs of bytes outside a set of ASCII separators. Bytes above 0x7F belong to words, so cutting
bytes cuts the same words as cutting characters would.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Rows handed to numpy at once hold at most this many bytes of text, or are a single row.
PIECE_BYTES = 2 << 20
#: The same for work that needs many times a text's memory.
SMALL_PIECE_BYTES = 512 << 10
SLICE_BYTES = 1 << 17
MULTIPLIER = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93


def separators(ranges: str) -> np.ndarray:
    """A table over the 256 bytes: True where a byte belongs to a word. `ranges` lists the separator characters."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in ranges]] = False
    return table


#: Words between the six white-space characters of ASCII.
SPACED = separators(" \t\n\x0b\x0c\r")
#: Words of ASCII letters, digits and everything outside ASCII.
ALPHANUMERIC = separators("".join(chr(i) for i in range(128) if not chr(i).isalnum()))
#: Lower-cases A to Z and leaves every other byte alone.
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], dtype=np.uint8)


@dataclass
class Words:
    """The words of a run of documents: those of document d are `hashes[first[d]:first[d + 1]]`."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def document(self, d: int) -> slice:
        return slice(int(self.first[d]), int(self.first[d + 1]))


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that the texts of one piece have `most` bytes together; a longer text is a piece of its own."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch[column]).fill_null(0))
        start, held = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows in them; a null row is empty."""
    texts = pa.array(column.fill_null("").cast(pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    hashes = hashes ^ (hashes >> np.uint64(32))
    hashes *= np.uint64(STEP)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(MULTIPLIER)
    return hashes ^ (hashes >> np.uint64(32))


#: One random value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
#: The power tables of this process, by size.
POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    if size not in POWERS:
        up, down = np.full(size, MULTIPLIER, np.uint64), np.full(size, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        POWERS.clear()
        POWERS[size] = np.cumprod(up), np.cumprod(down)
    return POWERS[size]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of the bytes of each span; spans come in order and do not overlap."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + SLICE_BYTES, side="right")))
        size = int(ends[stop - 1] - base)
        up, down = powers(SLICE_BYTES if size <= SLICE_BYTES else 1 << size.bit_length())
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[base : base + size]] * up[:size], out=sums[1:])
        left = starts[at:stop] - base
        hashes[at:stop] = (sums[ends[at:stop] - base] - sums[left]) * down[left]
        at = stop
    return mixed(hashes)


def words_of(column: pa.Array, is_word: np.ndarray = SPACED, lower: bool = False) -> Words:
    """The words of a text column with a 64-bit fingerprint each; equal words have equal fingerprints."""
    data, offsets = texts_of(column)
    if lower:
        data = LOWER[data]
    inside = is_word[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[filled] = inside[filled]
    closes[filled[1:] - 1] = inside[filled[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of every run of `size` consecutive words; run i starts at word i."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(MULTIPLIER) + hashes[k : k + n]
    return mixed(total)
