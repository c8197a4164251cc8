"""Keyed upserts and slice replacement against sequential plain-Python application."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import merge

LOADED = "2027-01-10 07:00:00"
OLD = dt.datetime(2026, 1, 1, 7, 0)

STATE = T.StructType([T.StructField(n, t) for n, t in [
    ("id", T.LongType()), ("kickoff", T.StringType()), ("team", T.StringType()), ("status", T.StringType()),
    ("score", T.IntegerType()), ("extracted_at", T.TimestampNTZType())]])
BATCH = "id bigint, kickoff string, team string, status string, score int, seq int, position int"
UPDATE = ["status", "score"]


def sequential_upsert(state_rows, batch_rows):
    """Apply batch rows one at a time in (seq, position) order, like single statements."""
    table = {r[0]: list(r) for r in state_rows}
    for r in sorted(batch_rows, key=lambda x: (x[5], x[6])):
        if r[0] in table:
            table[r[0]][3] = r[3]
            table[r[0]][4] = r[4]
            table[r[0]][5] = dt.datetime.fromisoformat(LOADED)
        else:
            table[r[0]] = [r[0], r[1], r[2], r[3], r[4], dt.datetime.fromisoformat(LOADED)]
    return sorted(tuple(v) for v in table.values())


STATE_ROWS = [(1, "k1", "A", "TIMED", None, OLD), (2, "k2", "B", "FINISHED", 3, OLD), (3, "k3", None, "TIMED", None, OLD)]
# Made-up batch: a repeated id within one document, a NULL update, new ids seen twice, late frozen changes.
BATCH_ROWS = [
    (1, "k1-moved", "Z", "FINISHED", 2, 1, 0),
    (1, "k1-again", "Y", "FINISHED", None, 1, 1),
    (3, "k3", "now known", "IN_PLAY", 1, 2, 0),
    (4, "k4", "D", "SCHEDULED", None, 1, 2),
    (4, "k4-later", "E", "FINISHED", 5, 2, 1),
    (5, "k5", None, None, None, 2, 2),
]


@pytest.mark.parametrize("broadcast_bytes", ["10MB", "-1"])
def test_upsert_equals_sequential_statements(spark, broadcast_bytes):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, broadcast_bytes)
    state = spark.createDataFrame(STATE_ROWS, STATE)
    batch = spark.createDataFrame(BATCH_ROWS, BATCH)
    got = merge.upsert(state, batch, "id", UPDATE, ["seq", "position"], LOADED).collect()
    spark.conf.set(setting, before)
    assert sorted(tuple(r) for r in got) == sequential_upsert(STATE_ROWS, BATCH_ROWS)


def test_upsert_twice_changes_only_load_time(spark):
    state = spark.createDataFrame(STATE_ROWS, STATE)
    batch = spark.createDataFrame(BATCH_ROWS, BATCH)
    once = merge.upsert(state, batch, "id", UPDATE, ["seq", "position"], LOADED)
    twice = merge.upsert(once, batch, "id", UPDATE, ["seq", "position"], "2027-02-01 00:00:00")

    def without_load_time(df):
        return sorted(tuple(r)[:-1] for r in df.collect())

    assert without_load_time(once) == without_load_time(twice)


def test_batches_apply_in_any_order(spark):
    """Batches that arrive newest first leave the state that one ordered upsert of all their rows gives."""
    seen = "struct<seq:int,position:int>"
    state = spark.createDataFrame(STATE_ROWS, STATE)
    late = state.select("*", *(F.lit(None).cast(seen).alias(c) for c in ("first_seen", "last_seen")))
    for part in (BATCH_ROWS[3:], BATCH_ROWS[:3]):
        fold = merge.fold_batch(spark.createDataFrame(part, BATCH), "id", ["kickoff", "team"], UPDATE, ["seq", "position"])
        late = merge.apply_in_any_order(late, fold, "id", UPDATE, LOADED)
    got = late.drop("first_seen", "last_seen").collect()
    assert sorted(tuple(r) for r in got) == sequential_upsert(STATE_ROWS, BATCH_ROWS)


SLICE_STATE = T.StructType([T.StructField(n, t) for n, t in [
    ("id", T.LongType()), ("competition_code", T.StringType()), ("season_id", T.LongType()),
    ("team_id", T.LongType()), ("extracted_at", T.TimestampNTZType())]])
ENTRIES = "file_path string, _index long, competition_code string, season_id bigint, team_id bigint"
DOCS = "file_path string, competition_code string, season_id bigint, _seq int, _rows long"


def sequential_replace(state_rows, docs, entries, first_id):
    """Apply documents one by one: delete the slice (NULL equals nothing), then insert entries."""
    table = [list(r) for r in state_rows]
    next_id = first_id
    for path, code, season, _seq, _rows in sorted(docs, key=lambda d: d[3]):
        if season is not None:
            table = [r for r in table if not (r[1] == code and r[2] == season)]
        for e in sorted((e for e in entries if e[0] == path), key=lambda e: e[1]):
            table.append([next_id, e[2], e[3], e[4], dt.datetime.fromisoformat(LOADED)])
            next_id += 1
    return table


def test_replace_slices_equals_sequential_documents(spark):
    state_rows = [(1, "WC", 1, 10, OLD), (2, "WC", 1, 11, OLD), (3, "WC", 2, 12, OLD), (4, "CL", None, 13, OLD),
                  (5, "CL", 1, 14, OLD)]
    # Made-up documents: a slice delivered twice, a NULL season delivered twice, and a delete-only document.
    docs = [("d1", "WC", 1, 1, 2), ("d2", "CL", None, 2, 1), ("d3", "WC", 1, 3, 1), ("d4", "CL", None, 4, 1),
            ("d5", "CL", 1, 5, 0)]
    entries = [("d1", 0, "WC", 1, 20), ("d1", 1, "WC", 1, 21), ("d2", 0, "CL", None, 30), ("d3", 0, "WC", 1, 22),
               ("d4", 0, "CL", None, 30)]
    got = merge.replace_slices(spark.createDataFrame(state_rows, SLICE_STATE), spark.createDataFrame(entries, ENTRIES),
                               spark.createDataFrame(docs, DOCS), LOADED, first_id=6).collect()
    want = sequential_replace(state_rows, docs, entries, 6)

    def without_ids(rows):
        return sorted(tuple(r)[1:] for r in rows)

    assert without_ids(got) == without_ids(want)
    ids = [r.id for r in got]
    assert len(set(ids)) == len(ids)
    assert all(i > 5 for i in ids if i not in (3, 4))


def test_offsets_count_the_rows_of_all_earlier_documents(spark):
    sizes = [(k * 37 % 101, k % 5) for k in range(101)]
    docs = spark.createDataFrame(sizes, "seq int, rows int").repartition(7)
    found = {r.seq: r._offset for r in merge.document_offsets(docs, ["seq"], "rows").collect()}
    assert found == {seq: sum(n for other, n in sizes if other < seq) for seq, _ in sizes}
    assert merge.document_offsets(docs.where("false"), ["seq"], "rows").count() == 0
