"""Deduplication operators against brute force on odd rows and on the shared tables."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from touchline.llm import exact_dedup, passages, similarity_join, tables

SPACED = r"[^\x20\x09-\x0D]+"


def test_exact_copies_with_any_digest(odd_docs, odd_texts):
    groups: dict[str, list] = {}
    for i, text in odd_texts:
        text = text or ""
        groups.setdefault("".join(re.findall(SPACED, text)), []).append((-len(text), i is None, i))
    expected = sorted(str((i, min(g)[2], len(g))) for g in groups.values() for _, _, i in g)
    for digest in (exact_dedup.sha256, lambda content: (F.length(content) % 3).cast("string")):
        found = exact_dedup.exact_duplicates(odd_docs, digest).collect()
        assert sorted(str((r.doc_id, r.keep_id, r.group_size)) for r in found) == expected
        assert sum(r.kept for r in found) == len(groups)


def shingles(text: str | None) -> frozenset:
    words = re.findall(SPACED, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def expected_groups(rows: list[tuple]) -> list[str]:
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label = [label[b] if x == label[a] else x for x in label]
    lowest: dict[int, int] = {}
    for (i, _), group in zip(rows, label):
        if i is not None:
            lowest[group] = min(i, lowest.get(group, i))
    return sorted(str((i, len(s), lowest.get(g))) for (i, _), s, g in zip(rows, sets, label))


def test_near_copies_form_groups(odd_docs, odd_texts):
    found = similarity_join.similarity_groups(odd_docs).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found) == expected_groups(odd_texts)


def test_large_group_of_near_copies(spark, odd_texts):
    words = odd_texts[0][1].split()
    rows = [(k, " ".join([*words[: 5 * k], f"new{k}", f"other{k}", *words[5 * k + 2 :]])) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similarity_join.similarity_groups(docs).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found) == expected_groups(rows)


@pytest.mark.parametrize("short", [0, 20])
def test_documents_around_a_large_group(spark, odd_texts, short):
    """Texts made up for the test: 150 near copies, and texts with more changes, some of them those of one near copy.

    Short texts may become centers from which the others differ alike.
    """
    words, rng, rows = odd_texts[0][1].split()[:150], random.Random(4), []

    def changed(text: list[str], n: int, name: str) -> list[str]:
        places = rng.sample(range(5, 145), n)
        return [f"{name}x{k}" if k in places else w for k, w in enumerate(text)]

    copies = [changed(words, rng.choice([1, 1, 2]), f"copy{k}") for k in range(150)]
    others = [changed(words, 4, f"far{k}") for k in range(30)] + [changed(words, 3, f"near{k}") for k in range(10)]
    others += [changed(copies[k], 3, f"like{k}") for k in range(20)] + [changed(words, 3, f"cut{k}")[: 125 + k] for k in range(short)]
    rows = [(k, " ".join(text)) for k, text in enumerate(copies + others)]
    found = similarity_join.similarity_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in found) == expected_groups(rows)


def test_repeated_passages_are_removed(spark, odd_texts):
    rows = sorted({i: t for i, t in odd_texts if i is not None}.items())
    seen, expected = set(), []
    for i, text in rows:
        words, gone = re.findall(SPACED, text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        expected.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, passages.without_repeats(docs).collect())) == expected


def test_repeated_rows_and_empty_tables(odd_docs):
    assert passages.without_repeats(odd_docs).count() == odd_docs.count()
    nothing = odd_docs.filter("false")
    for operator in (exact_dedup.exact_duplicates, similarity_join.similarity_groups, passages.without_repeats):
        assert operator(nothing).collect() == []


def test_selection_keeps_columns_and_one_of_repeated_rows(odd_docs):
    kept = tables.only(odd_docs, odd_docs.select(tables.fingerprint().alias("text_key")))
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.distinct().count()


def test_selections_part_the_documents(odd_docs):
    keys = odd_docs.filter("doc_id % 3 = 0").select(tables.fingerprint().alias("text_key"))
    chosen = odd_docs.filter("doc_id % 3 = 0")
    assert sorted(map(str, tables.only(odd_docs, keys).collect())) == sorted(map(str, chosen.distinct().collect()))
    assert sorted(map(str, tables.without(odd_docs, keys).collect())) == sorted(map(str, odd_docs.exceptAll(chosen).collect()))
    assert tables.without(odd_docs, keys.filter("false")).count() == odd_docs.count()
