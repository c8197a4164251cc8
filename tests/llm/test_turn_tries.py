"""The trie of rebuilt conversations equals one that plain Python builds from their whole turns."""

from __future__ import annotations

import zlib
from collections import defaultdict
from hashlib import sha256

from touchline.llm import turn_tries

SCHEMA = "conv_id long, turn long, role string, text string, node long"
#: Conversations made up for the test: shared beginnings, nulls, ties, repeated turns, a family without its first member.
ROWS = [(c, t, "user" if t % 2 else "assistant", f"text {min(t, 3)} {c // 20 if t > 4 else ''} é", 0)
        for c in (*range(0, 60), 101, 102, 1003) for t in range(1, 2 + c % 11)] + [
    (5, None, None, None, 0), (5, None, None, "x", 0), (7, 2, "user", "again", 0), (7, 2, "user", "again", 0),
    (None, 1, "user", "nobody's", 0), (200, 1, "user", "", 0), (201, 1, "user", "gone", 0)]


def expected(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(found)] for c, found in turns.items()}
    rebuilt = {}
    for c in own:
        h = zlib.crc32(str(c).encode()) % 9
        rebuilt[c] = tuple(own.get(c - c % 5, [])[:h] + own[c][h:])
    members = defaultdict(list)
    for c, found in sorted(rebuilt.items()):
        for d in range(len(found) + 1):
            members[found[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        return [node] + [n for child in children[node] for n in subtree(child)]

    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]),
                   sum(not children[s] for s in subtree(n)),
                   sum((len(members[s]) - 1) * len(s[-1][1].encode()) for s in subtree(n) if s),
                   sha256(",".join(str(c) for c in m if rebuilt[c] == n).encode()).hexdigest())
                  for n, m in members.items())


def found(rows) -> list[tuple]:
    return sorted(tuple(r) for r in rows.collect())


def test_trie_equals_one_built_from_whole_conversations(spark):
    conversations = spark.createDataFrame(ROWS, SCHEMA).repartition(5)
    assert found(turn_tries.turn_trie(conversations)) == expected(ROWS)


def test_no_conversations_make_no_trie(spark):
    assert found(turn_tries.turn_trie(spark.createDataFrame([], SCHEMA))) == []


def test_long_id_lists_are_hashed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(turn_tries, "CHUNK_CHARS", 20)
    rows = [(c, 1, "user", "same", 0) for c in range(50)]
    assert found(turn_tries.turn_trie(spark.createDataFrame(rows, SCHEMA).repartition(4))) == expected(rows)


def test_equal_fingerprints_of_different_turns_are_noticed(spark, monkeypatch):
    turns = turn_tries.stored_turns(spark.createDataFrame([(0, 1, "user", "a", 0), (5, 1, "user", "b", 0)], SCHEMA))
    members = turn_tries.beginnings(turns, 0)
    assert turn_tries.agree(turns, members)
    clashing = members.selectExpr("conv_id", "depth", "up", "cast(depth as long) AS node", "source", "place")
    assert not turn_tries.agree(turns, clashing)
