"""Token files hold exactly what the tokenizers library returns for whole texts."""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from touchline.llm import token_files

#: Texts made up for the test: case, stops, names of special tokens in both cases, combining and wide characters.
ODD = ["Don't STOP... it's 2 late!?", "<|endoftext|>. <|ENDOFTEXT|>", "é ́x 　 wide space", "ΟΔΟΣ ǅ ß İ", "a.b,c:d 'll he'll.",
       "word", "WORD.", "word?!", "\x1c\x85x y", "日本 語", ".", "!!", "x" * 3000]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_str(token_files.tokenizer_json())


def expected(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_str(token_files.tokenizer_json())
    out, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


@pytest.mark.parametrize("block, blocks", [(1 << 20, 64), (100, 2)])
def test_files_hold_the_ids_of_whole_texts(spark, tmp_path, monkeypatch, block, blocks):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", block)
    monkeypatch.setattr(token_files, "FILE_BLOCKS", blocks)
    rows = [(None, "No id"), (900, None), (901, ""), (-5, " \n")] + [(i * 7 % 500, t + f" {i % 20}") for i, t in enumerate(ODD * 10)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, size long").repartition(4)
    token_files.write_tokens(token_files.word_tokens(docs, token_files.tokenizer_json()), f"{tmp_path}/tokens")
    found = token_files.token_index(spark, f"{tmp_path}/tokens").collect()
    assert sorted(map(tuple, found), key=lambda r: r[1]) == expected(rows)


def test_no_documents_make_empty_files(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(token_files.word_tokens(docs, token_files.tokenizer_json()), f"{tmp_path}/tokens")
    assert token_files.token_index(spark, f"{tmp_path}/tokens").collect() == []


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_packed_ranks_come_back(ranks):
    control, data = token_files.packed(np.array(ranks, np.uint32))
    found = token_files.unpacked(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8))
    assert found[: len(ranks)].tolist() == ranks and not found[len(ranks):].any()


@settings(deadline=None, max_examples=200)
@given(st.text(alphabet="aBé'.,!? \t\n<|>12́Σs", max_size=30))
def test_words_encode_like_whole_texts(text):
    tokenizer = library()
    ids, _ = token_files.WordEncoder(tokenizer)(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_plain_words_skip_the_normaliser():
    """Normalising takes most of the library's time, and words of plain letters do not need it."""
    texts = []

    class Recorder:
        """The library's tokenizer, which notes what it is given."""

        def __getattr__(self, name: str):
            return getattr(library(), name)

        def encode(self, text: str, **options):
            texts.append(text)
            return library().encode(text, **options)

        def encode_batch_fast(self, batch: list[str], **options):
            texts.extend(batch)
            return library().encode_batch_fast(batch, **options)

    text = "Zwei Bäume, ĘDYTA (x2) zwei!"
    ids, _ = token_files.WordEncoder(Recorder())(pa.array([text]))
    assert ids.tolist() == library().encode(text, add_special_tokens=False).ids
    assert sorted(texts) == ["!", "(x2)", ","]


def test_every_letter_encodes_like_in_whole_texts():
    letters = [chr(i) for i in range(0xA0, 0x180)]
    texts = [f"{a}b{a}, {a}" for a in letters] + [f"A{a}{b}'s" for a, b in zip(letters, letters[1:])]
    ids, first = token_files.WordEncoder(library())(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [library().encode(t, add_special_tokens=False).ids for t in texts]
