"""Raw tables kept in a folder: found again by path alone, changed part by part, and switched all at once."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from touchline import schemas
from touchline.plans import loads, store_loads
from touchline.sources import snapshots, store, tables

DAY1, DAY2 = "2026-06-12", "2026-06-13"
NAMES = {"match_records": "matches", "team_records": "teams", "standing_records": "standings", "scorer_records": "scorers"}


def standings(season, *teams):
    table = [b.standing_entry(i, t, f"T{t}") for i, t in enumerate(teams, 1)]
    return {"season": {"id": season}, "standings": [{"stage": "GROUP", "group": None, "table": table}]}


# Made-up landing: on day 2 one competition's teams file is broken, so its standings are not loaded.
LANDING = [
    b.row("AA", DAY1, "matches", {"matches": [b.match(i) for i in range(1, 8)]}),
    b.row("AA", DAY1, "standings", standings(3, 701, 702)),
    b.row("BB", DAY1, "standings", standings(None, 701)),
    b.row("BB", DAY1, "scorers", {"season": {"id": 3}, "scorers": [b.scorer(1, "Made Up", 10, 2)]}),
    b.row("AA", DAY2, "matches", {"matches": [b.match(3, score=(4, 4), winner="DRAW"), b.match(50)]}),
    b.row("AA", DAY2, "teams", '{"teams": [{"id": 703, "name": "Cut off'),
    b.row("AA", DAY2, "standings", standings(3, 709)),
    b.row("BB", DAY2, "matches", {"matches": [b.match(3, status="POSTPONED", score=(None, None), winner=None)]}),
    b.row("BB", DAY2, "teams", {"teams": [b.team(701, "Upper Village")]}),
    b.row("BB", DAY2, "standings", standings(None, 705)),
]


def empty_store(spark, root) -> store.Version:
    return store.create(spark, root, {n: tables.empty_table(spark, n) for n in schemas.RAW_TABLE_NAMES.values()}, parts=4)


def rows(df, *dropped) -> list[tuple]:
    return sorted((tuple(r) for r in df.drop(*dropped).collect()), key=str)


def test_daily_loads_equal_one_load_per_competition(spark, tmp_path):
    snaps = b.snapshot_frame(spark, LANDING)
    root = f"{tmp_path}/store"
    empty_store(spark, root)
    store_loads.load_days(spark, root, snaps)

    tables.init_raw_tables(spark, f"{tmp_path}/plain")
    state = loads.RawState.at(f"{tmp_path}/plain")
    for day in (DAY1, DAY2):
        for code in ("AA", "BB"):
            state = loads.snapshot_load(spark, state, snaps, [code], day, f"{day} 07:00:00", f"{tmp_path}/{code}-{day}").state
    found = store.newest(spark, root)
    assert found.number == 3
    for stored, logical in NAMES.items():
        dropped = ["id"] if stored in ("standing_records", "scorer_records") else []
        assert rows(found.read(spark, stored), *dropped) == rows(state.read(spark, logical), *dropped)
    log = found.read(spark, "load_audit")
    assert rows(log, "id") == rows(state.read(spark, "extraction_log"), "id")
    assert sorted(r.id for r in log.collect()) == list(range(1, log.count() + 1))


def files_below(root) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, found in os.walk(root) for f in found}


def test_a_small_batch_rewrites_one_part(spark, tmp_path):
    root = f"{tmp_path}/store"
    empty_store(spark, root)
    first = store_loads.load_day(spark, root, b.snapshot_frame(spark, LANDING[:1]), DAY1, f"{DAY1} 07:00:00")
    before = files_below(root)
    batch = [b.row("AA", DAY2, "matches", {"matches": [b.match(3, score=(9, 9), winner="DRAW")]})]
    second = store_loads.load_day(spark, root, b.snapshot_frame(spark, batch), DAY2, f"{DAY2} 07:00:00")
    changed = {(table, part) for table, part, _ in first.folders ^ second.folders if table != "load_audit"}
    assert len(changed) == 1 and len([f for f in first.folders if f[0] == "match_records"]) > 1
    assert files_below(root).items() >= before.items()
    assert {r.id: r.home_score for r in second.read(spark, "match_records").collect()}[3] == 9


def test_a_load_that_dies_changes_nothing(spark, tmp_path, monkeypatch):
    root = f"{tmp_path}/store"
    empty_store(spark, root)
    store_loads.load_day(spark, root, b.snapshot_frame(spark, LANDING), DAY1, f"{DAY1} 07:00:00")
    before = {n: rows(store.newest(spark, root).read(spark, n)) for n in NAMES}

    def die(*_):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(store.Version, "commit", die)
        with pytest.raises(RuntimeError):
            store_loads.load_day(spark, root, b.snapshot_frame(spark, LANDING), DAY2, f"{DAY2} 07:00:00")
    assert {n: rows(store.newest(spark, root).read(spark, n)) for n in NAMES} == before
    again = store_loads.load_day(spark, root, b.snapshot_frame(spark, LANDING), DAY2, f"{DAY2} 07:00:00")
    assert again.number == 3 and again.read(spark, "match_records").where("id = 50").count() == 1


def test_stores_are_created_once_and_must_exist(spark, tmp_path):
    assert store.newest(spark, f"{tmp_path}/nowhere") is None
    with pytest.raises(ValueError):
        store_loads.load_day(spark, f"{tmp_path}/nowhere", b.snapshot_frame(spark, LANDING), DAY1, None)
    empty_store(spark, f"{tmp_path}/store")
    with pytest.raises(ValueError):
        empty_store(spark, f"{tmp_path}/store")


def test_rebuild_from_files_ignores_indentation_and_logs_each_file(spark, tmp_path):
    again = b.row("AA", DAY1, "matches", {"matches": [b.match(99)]}, path="older/copy")
    landed = [*LANDING, again[:5] + (LANDING[0][5].replace(year=2020),) + again[6:]]
    assert snapshots.write_json_files(b.snapshot_frame(spark, landed), f"{tmp_path}/files") == len(LANDING)
    path = f"{tmp_path}/files/AA/{DAY1}/matches.json"
    with open(path, encoding="utf-8") as file:
        text = file.read()
    assert text == LANDING[0][6]
    with open(path, "w", encoding="utf-8") as file:
        json.dump(json.loads(text), file)

    built = store_loads.rebuild(spark, f"{tmp_path}/tables", snapshots.read_json_files(spark, f"{tmp_path}/files"), "2026-06-14 07:00:00")
    matches = {r.id: r for r in built.read(spark, "match_records").collect()}
    assert sorted(matches) == [1, 2, 3, 4, 5, 6, 7, 50]
    assert (matches[3].competition_code, matches[3].status, matches[3].home_score) == ("AA", "POSTPONED", None)
    # Unlike in a daily load, a rejected file keeps nothing else from loading.
    assert {(r.competition_code, r.season_id, r.team_id) for r in built.read(spark, "standing_records").collect()} == {
        ("AA", 3, 709), ("BB", None, 701), ("BB", None, 705)}
    assert built.read(spark, "team_records").count() == built.read(spark, "scorer_records").count() == 1
    log = built.read(spark, "load_audit").orderBy("id").collect()
    assert [r.id for r in log] == list(range(1, len(LANDING) + 1))
    assert [(r.competition_code, r.endpoint, r.records_loaded) for r in log if r.status == "error"] == [("AA", "teams", 0)]


def test_missing_files_build_empty_tables(spark, tmp_path):
    built = store_loads.rebuild(spark, f"{tmp_path}/tables", snapshots.read_json_files(spark, f"{tmp_path}/nowhere"), None)
    assert [built.read(spark, n).count() for n in (*NAMES, "load_audit")] == [0] * 5


def test_fractional_seasons_replace_the_slice_they_load(spark, tmp_path):
    root = f"{tmp_path}/store"
    empty_store(spark, root)
    landed = [b.row("AA", DAY1, "standings", standings(3, 701)), b.row("AA", DAY2, "standings", standings(2.4999999, 702))]
    store_loads.load_days(spark, root, b.snapshot_frame(spark, landed))
    found = store.newest(spark, root).read(spark, "standing_records").select("season_id", "team_id").orderBy(F.col("season_id"))
    assert [tuple(r) for r in found.collect()] == [(2, 702), (3, 701)]


def rows_written(spark, version, folders) -> int:
    return sum(spark.read.parquet(f"{version.root}/{folder}").count() for table, _, folder in folders if table == "match_records")


def test_a_load_writes_only_the_rows_it_changes(spark, tmp_path):
    root = f"{tmp_path}/store"
    empty_store(spark, root)
    given = [b.row("AA", DAY1, "matches", {"matches": [b.match(i) for i in range(1, 41)]})]
    first = store_loads.load_day(spark, root, b.snapshot_frame(spark, given), DAY1, f"{DAY1} 07:00:00")
    batch = [b.row("AA", DAY2, "matches", {"matches": [b.match(3, score=(9, 9), winner="DRAW")]})]
    second = store_loads.load_day(spark, root, b.snapshot_frame(spark, batch), DAY2, f"{DAY2} 07:00:00")
    assert rows_written(spark, second, second.folders - first.folders) == 1
    # Merging the change for good leaves the same table, and every row once.
    merged = second.merged(spark, "match_records", "made-up", most=0)
    assert rows_written(spark, merged, merged.folders) == 40
    assert rows(merged.read(spark, "match_records")) == rows(second.read(spark, "match_records"))
