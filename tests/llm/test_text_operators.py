"""Language, tokens, benchmark search, licences and resampling on odd rows and the shared tables."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from touchline.llm import decontamination, language, licenses, quality, tables, tokens


def test_held_out_languages_are_recognised(spark, sf001):
    found = language.run_languages(spark, sf001).join(tables.read(spark, sf001, "documents").select("doc_id", "lang"), "doc_id")
    held = found.filter("held_out AND lang IS NOT NULL AND lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held) > 100
    assert all(0 <= r.score <= 1 for r in held)


def test_texts_without_letters_have_no_language(spark, odd_docs):
    models = language.learn_languages(spark.createDataFrame([("x", "abc abd abe"), ("y", "uvw uvx uvy")], "lang string, text string"))
    found = {r.row.text: r for r in language.identified(odd_docs, models).collect()}
    assert found[None].lang_pred == found[" \t\n"].lang_pred == "und" and not found[""].accepted
    assert language.identified(odd_docs.filter("false"), models).collect() == []
    assert models.classify(["abc", "uvw", "12 !", None])[0] == ["x", "y", "und", "und"]


def test_rare_grams_of_a_large_language_count(spark):
    rng = random.Random(5)
    texts = ["".join(chr(0x4E00 + int(rng.paretovariate(0.5)) % 3000) for _ in range(9000)) for _ in range(131)]
    models = language.learn_languages(spark.createDataFrame([("x", t) for t in texts[1:]], "lang string, text string"))
    seen = np.unique(language.grams_of(texts[1:])[0])
    assert len(seen) > 500_000 and np.array_equal(models.models[0].grams[-1], seen)
    assert models.classify(texts[:1])[2].all()


def test_chunks_encode_like_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", " ", "　", "\x85", "'s", "1", "!", "<|endoftext|>", "日", "😀", "\r\n"]
    rng = random.Random(4)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)] + [None]
    ids, decoded = tokens.ChunkEncoder(tokenizer)(pa.array(texts))
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert ids.to_pylist() == expected
    assert decoded.to_pylist() == [tokenizer.decode(e, skip_special_tokens=False) for e in expected]


def test_words_are_encoded_and_decoded_once():
    """The library takes most of the time, so texts of known words must not go through it again."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    encoded, decoded = [], []

    class Recorder:
        """The library's tokenizer, which notes what it is given."""

        def __getattr__(self, name: str):
            return getattr(tokenizer, name)

        def encode(self, text: str, **options):
            encoded.append(text)
            return tokenizer.encode(text, **options)

        def encode_batch_fast(self, texts: list[str], **options):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

        def decode_batch(self, ids: list[list[int]], **options):
            decoded.extend(ids)
            return tokenizer.decode_batch(ids, **options)

    rng = random.Random(6)
    words = ["".join(rng.choices("bcdfglmnrst", k=7)) for _ in range(200)]
    texts = [" ".join(rng.choice(words) + rng.choice(["", ".", ",", "?!"]) for _ in range(500)) for _ in range(200)]
    ids, found = tokens.ChunkEncoder(Recorder())(pa.array(texts))
    assert ids.to_pylist() == [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert found.to_pylist() == texts
    assert sum(map(len, encoded)) < sum(map(len, texts)) / 10
    assert sum(map(len, decoded)) < len(ids.flatten()) / 10


def test_chunks_of_several_batches_encode_like_whole_texts(monkeypatch):
    """Texts made up for the test, of marks, wide characters and pieces of a special token's name."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 20_000)
    parts = ["ab", "Cd", "né", "12", " ", " ", "  ", "\n", ".", ",", "'ll", "'", "-", "\xa0", "\u2003", "\x1c", "\x7f", "語", "я", "😀",
             "𠀀", "e\u0301", "<|endoftext|>", "<|", "endoftext", "|>"]
    rng = random.Random(7)
    encoder = tokens.ChunkEncoder(tokenizer)
    for size in (0, 1, *[300] * 20):
        texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(size)]
        ids, decoded = encoder(pa.array(texts, pa.string()))
        expected = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        assert ids.to_pylist() == expected
        assert decoded.to_pylist() == tokenizer.decode_batch(expected, skip_special_tokens=False)


def test_benchmark_passages_are_found(spark, odd_docs, odd_texts):
    items = [(1, odd_texts[8][1][-200:]), (2, "One"), (3, None), (4, "..."), (5, "again again again"), (2, "One"), (None, "b c")]
    found = decontamination.contaminated_documents(
        odd_docs, spark.createDataFrame(items, "item_id long, text string")).collect()

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    expected = []
    for i, text in odd_texts:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            wanted = words(item)
            size = min(10, len(wanted))
            windows = {tuple(wanted[k : k + size]) for k in range(len(wanted) - size + 1)} if size else ()
            for k in range(len(own) - size + 1) if size else ():
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    names.update([str(name)] if name else [])
        expected.append(str((i, len(own), len(hit), sorted(names))))
    assert sorted(str((r.doc_id, r.n_words, r.n_hit, r["items"])) for r in found) == sorted(expected)
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in decontamination.contaminated_documents(odd_docs, nothing).collect()} == {0}


def test_notices_are_found_by_line(spark):
    rows = [(1, "Prose.\nreleased under the MIT licence\nReleased under the MIT License!"), (2, None), (3, "under the")]
    found = {r.doc_id: r.found for r in licenses.licensed(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(f.license, f.dice) for f in found[1]] == [("MIT", 1.0)] and found[2] == found[3] == []


def test_notices_are_found_inside_longer_passages(spark):
    by_sa = "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License"
    rows = [(1, "This project is released under the MIT License."), (2, f"Café notes. {by_sa}, as all of them\nare. " + "More. " * 30),
            (3, "It is released under the terms of the MIT."), (4, "We use code released under the MIT License, and this text "
             "is licensed under CC BY-NC 4.0, which the authors chose.")]
    found = {r.doc_id: r.found for r in licenses.licensed(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(f.license, f.passage) for f in found[1]] == [("MIT", "released under the MIT License")]
    assert [(f.license, f.passage) for f in found[2]] == [("CC-BY-SA-4.0", by_sa)]
    assert found[3] == [] and {f.license for f in found[4]} == {"MIT", "CC-BY-NC-4.0"}


def test_usual_licences_are_known(spark):
    texts = licenses.full_texts()
    notices = [("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms "
                "of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of "
                "the License, or (at your option) any later version."), ("ISC", "Licensed under the ISC License.")]
    rows = [(k, f"Some words before. {text} And after.") for k, (_, text) in enumerate(texts + notices)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.found for r in licenses.licensed(docs, licenses.NOTICES + texts).collect()}
    best = [max(found[k], key=lambda f: len(f.passage)).license for k in range(len(rows))]
    assert best == [license for license, _ in texts + notices]


def test_sample_prefers_the_target(spark):
    rows = [(k, ("good words here " if k % 2 else "other stuff there ") * 20) for k in range(200)] + [(200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = quality.resampled(quality.importance(docs, docs.filter("doc_id % 2 = 1 AND doc_id < 50")), share=0.25).collect()
    drawn = [r.doc_id for r in found if r.drawn]
    assert len(found) == 201 and len(drawn) == 51 and sum(d % 2 for d in drawn) >= 49


def test_sample_holds_the_clean_and_few_toxic_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = tables.read(spark, root, "documents"), tables.read(spark, root, "labels")
    found = quality.resembling(docs, labels.filter(~language.held_out())).join(labels.filter(language.held_out()), "doc_id")
    drawn = {(r.quality, r.toxic): r.drawn for r in found.groupBy("quality", "toxic").agg(
        F.avg(F.col("drawn").cast("int")).alias("drawn")).collect()}
    assert drawn[1, 0] > 0.9 and drawn[1, 1] < 0.4 and max(drawn[0, 0], drawn[0, 1]) < 0.1, drawn


def test_sample_is_as_large_as_the_good_share(spark):
    docs = spark.createDataFrame([(k, f"text {k % 4}") for k in range(100)], "doc_id long, text string")
    for good in (1, 3):
        labels = docs.filter("doc_id < 40").selectExpr("doc_id", f"int(doc_id % 4 < {good}) AS quality", "0 AS toxic")
        assert quality.resembling(docs, labels).filter("drawn").count() == 25 * good


def test_no_documents_give_no_sample(spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert quality.resembling(spark.createDataFrame([], "doc_id long, text string"), labels).collect() == []
