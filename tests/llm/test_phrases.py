"""The best phrases equal those found by counting every run of words in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from touchline.llm import phrases


def expected(rows: list[tuple], best: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= phrases.LEAST_COUNT}
        most = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    most[p[i : i + size]] = max(most[p[i : i + size]], a)
        rows = []
        for p, a in candidates.items():
            score, _, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            if 100 * most[p] < 80 * a:
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:best], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up(seed: int, n: int) -> list[tuple]:
    """Texts made up for the test: a few very frequent words, set phrases among them, stops, nulls and odd characters."""
    rng = random.Random(seed)
    set_phrases = ["the last of us", "New York", "in spite of", "é日 x", "of the", "a b a b a b"]
    rows = [(None, "en"), ("", None), (" \t\n", "de"), ("one", "fr"), ("x y " * 3000, None)]
    for i in range(n):
        words = [rng.choice(set_phrases) if rng.random() < 0.1 else "w" + str(int(rng.paretovariate(0.7)) % 60) for _ in range(40)]
        rows.append((re.sub("w7 ", "w7, ", " ".join(words)), rng.choice(["en", "en", "de", None])))
    return rows


@pytest.mark.parametrize("best", [3, 40, 2000])
def test_phrases_equal_those_of_counting_all_runs(spark, best):
    rows = made_up(best, 1200)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, n long, phrase string").repartition(3)
    found = phrases.phrases(docs, best)
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, best)


def test_no_documents_have_no_phrases(spark):
    assert phrases.phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_counters_grow_with_the_words(spark, monkeypatch):
    """Made-up texts of rare pairs only, so many that the smallest table of counters would pass half of them for frequent."""
    monkeypatch.setattr(phrases, "LEAST_BITS", 16)
    words, drawn = 2_000_000, random.Random(5)
    rows = [(" ".join(drawn.choices([f"w{i}" for i in range(5000)], k=words // 20)), "en") for _ in range(20)]
    bits = phrases.frequent_cells(spark.createDataFrame(rows, "text string, lang string"), words)
    assert np.unpackbits(bits[0]).mean() < 0.01
    # So do a billion words, about 6 GB of text.
    assert 10**9 / (1 << phrases.counter_bits(10**9)) < phrases.LEAST_COUNT / 3
