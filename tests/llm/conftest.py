"""Small tables of texts for the corpus operators."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone light paper house green cloud music table north early seven glass water bread horse".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Texts made up for the tests: copies, near copies, shared passages, nulls, empty, long and repeated rows."""
    base, passage = prose(1, 200), prose(2, 40)
    near = base.replace(base.split()[50], "changed", 1)
    rows = [(1, base), (2, base.replace(" ", "\n ")), (3, near), (4, None), (5, ""), (6, " \t\n"), (7, "One"), (8, "one"),
            (9, prose(3, 60) + " " + passage), (10, passage.upper() + " " + prose(4, 60)), (11, passage + " " + prose(5, 30)),
            (12, "again " * 70), (13, prose(6, 20_000)), (14, "é日   <|endoftext|> it's"), (9, prose(7, 30)), (3, near),
            (None, prose(8, 50)), (None, "a b c")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with a column whose name operators use inside."""
    return spark.createDataFrame([(i, t, 0) for i, t in odd_texts], "doc_id long, text string, n long").repartition(3)
