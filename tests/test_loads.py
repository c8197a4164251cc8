"""Loads over small made-up landing tables: stop at the first bad file, restart, backfill, history, landing."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from touchline import schemas
from touchline.operators.quality import DataQualityError
from touchline.plans import loads, models
from touchline.sources import snapshots, tables


def _empty_state(spark) -> loads.RawState:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables.init_raw_tables(spark, root)
    return loads.RawState.at(root)


def _rows_without(df, drop):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


DAY1, DAY2 = "2026-06-12", "2026-06-13"

# Made-up landing: day 1 is clean; on day 2 the teams file is broken.
LANDING = [
    b.row("WC", DAY1, "matches", {"matches": [b.match(1, status="TIMED", score=(None, None), winner=None,
                                                       home=None, away=None),
                                              b.match(2)]}),
    b.row("WC", DAY1, "teams", {"teams": [b.team(701, "Upper Village"), b.team(702, "Lower Village")]}),
    b.row("WC", DAY1, "standings", {"season": {"id": 1}, "standings": [
        {"stage": "GROUP_STAGE", "group": "GROUP_A", "table": [b.standing_entry(1, 701, "Upper Village")]}]}),
    b.row("WC", DAY1, "scorers", {"scorers": [b.scorer(1, "Made Up", 10, 2)]}),
    b.row("WC", DAY2, "matches", {"matches": [b.match(1, utc="2031-02-20T18:00:00Z"),
                                              b.match(3, status="SCHEDULED", score=(None, None), winner=None)]}),
    b.row("WC", DAY2, "teams", '{"teams": [{"id": 703, "name": "Cut off'),
    b.row("WC", DAY2, "standings", {"season": {"id": 1}, "standings": []}),
    b.row("BSA", DAY2, "matches", {"matches": [b.match(9)]}),
]


def test_load_stops_at_first_rejected_document(spark):
    snaps = b.snapshot_frame(spark, LANDING)
    state = _empty_state(spark)
    first = loads.snapshot_load(spark, state, snaps, ["WC"], DAY1, "2026-06-13 07:00:00",
                                tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert not first.failed
    assert [tuple(r) for r in first.log.orderBy("seq").collect()] == [
        (1, "WC", "matches", "success", 2), (2, "WC", "teams", "success", 2),
        (3, "WC", "standings", "success", 1), (4, "WC", "scorers", "success", 1)]
    second = loads.snapshot_load(spark, first.state, snaps, ["WC", "BSA"], DAY2, "2026-06-14 07:00:00",
                                 tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert second.failed
    assert [tuple(r) for r in second.log.orderBy("seq").collect()] == [
        (1, "WC", "matches", "success", 2), (2, "WC", "teams", "error", 0)]
    matches = {r.id: r for r in second.state.read(spark, "matches").collect()}
    assert sorted(matches) == [1, 2, 3]
    # Kickoff and teams stay as first loaded; status and score follow the newest document.
    assert matches[1].home_team_id is None and str(matches[1].utc_date) == "2031-02-03 04:05:06"
    assert (matches[1].status, matches[1].home_score, matches[1].winner) == ("FINISHED", 2, "HOME_TEAM")
    audit = second.state.read(spark, "extraction_log").orderBy("id").collect()
    assert [(a.endpoint, a.status) for a in audit][-2:] == [("matches", "success"), ("teams", "error")]
    assert len({a.id for a in audit}) == len(audit) == 6
    assert audit[-1].error_message


def test_rerun_after_interruption_equals_uninterrupted_run(spark):
    snaps = b.snapshot_frame(spark, LANDING)
    start = _empty_state(spark)
    full = loads.snapshot_load(spark, start, snaps, ["WC"], DAY1, "2026-06-13 07:00:00",
                               tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    checked = loads.checked_documents(spark, loads.select_documents(snaps, ["WC"], DAY1), ["WC"])
    partial = loads.apply_documents(spark, start, checked.where(F.col("_seq") <= 2), "2026-06-13 06:00:00",
                                    tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    resumed = loads.snapshot_load(spark, partial, snaps, ["WC"], DAY1, "2026-06-13 07:00:00",
                                  tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    for name in ("matches", "teams"):
        assert (_rows_without(resumed.state.read(spark, name), ["extracted_at"])
                == _rows_without(full.state.read(spark, name), ["extracted_at"]))
    assert (_rows_without(resumed.state.read(spark, "standings"), ["id", "extracted_at"])
            == _rows_without(full.state.read(spark, "standings"), ["id", "extracted_at"]))
    # The scorer document has no season, so a second attempt appends its entries again.
    assert resumed.state.read(spark, "scorers").count() == full.state.read(spark, "scorers").count()


def test_backfill_equals_ordered_upserts(spark):
    snaps = b.snapshot_frame(spark, LANDING)
    log, state = loads.backfill_load(spark, _empty_state(spark), snaps, ["WC", "BSA"], DAY1, DAY2,
                                     tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert [(str(r.extraction_date), r.seq, r.status) for r in log.orderBy("extraction_date", "seq").collect()] == [
        (DAY1, 1, "success"), (DAY1, 2, "success"), (DAY1, 3, "success"), (DAY1, 4, "success"),
        (DAY2, 1, "success"), (DAY2, 2, "error")]
    ids = sorted(r.id for r in state.read(spark, "matches").collect())
    assert ids == [1, 2, 3]


def test_status_history_merges_equal_days(spark):
    days = ["2026-06-10", "2026-06-11", "2026-06-12", "2026-06-13"]
    statuses = [("TIMED", None, None), ("TIMED", None, None), ("FINISHED", 1, 0), ("FINISHED", 1, 0)]
    rows = [b.row("WC", day, "matches", {"matches": [b.match(5, status=s, score=(h, a),
                                                              winner="HOME_TEAM" if h else None)]})
            for day, (s, h, a) in zip(days, statuses)]
    got = loads.status_history(b.snapshot_frame(spark, rows)).orderBy("valid_from").collect()
    assert [(r.status, str(r.valid_from), None if r.valid_to is None else str(r.valid_to), r.is_current)
            for r in got] == [("TIMED", "2026-06-10", "2026-06-12", False), ("FINISHED", "2026-06-12", None, True)]


def test_landing_store_rewrites_same_day_and_keeps_others(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "docs")
    first = [b.row("WC", DAY1, "matches", {"matches": [b.match(1)]}),
             b.row("WC", DAY2, "matches", "{broken json"),
             b.row("CL", DAY1, "teams", {"teams": [b.team(1, "Zürich Ünïcode")]})]
    snapshots.land_documents(b.snapshot_frame(spark, first), store)
    rewrite = [b.row("WC", DAY1, "matches", {"matches": [b.match(1), b.match(2)]})]
    snapshots.land_documents(b.snapshot_frame(spark, rewrite), store)
    got = {(r.competition_code, str(r.extraction_date), r.endpoint): r.body
           for r in snapshots.read_landed(spark, store).collect()}
    assert len(got) == 3
    assert len(json.loads(got[("WC", DAY1, "matches")])["matches"]) == 2
    assert got[("WC", DAY2, "matches")] == "{broken json"
    assert json.loads(got[("CL", DAY1, "teams")])["teams"][0]["name"] == "Zürich Ünïcode"


def test_raw_tables_created_empty_and_typed(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r.table_name: (r.existed, r.row_count) for r in tables.init_raw_tables(spark, root).collect()}
    assert first == {n: (False, 0) for n in schemas.RAW_TABLE_NAMES}
    second = {r.table_name: r.existed for r in tables.init_raw_tables(spark, root).collect()}
    assert all(second.values())
    for stored in schemas.RAW_TABLE_NAMES.values():
        assert tables.read_table(spark, root, stored).schema == schemas.TABLES[stored]


def test_folder_date_comes_from_the_fetch_day(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "docs")
    rows = [b.row("WC", DAY1, "teams", {"teams": []})]
    frame = b.snapshot_frame(spark, rows).drop("extraction_date")
    snapshots.land_documents(frame, store)
    got = snapshots.read_landed(spark, store).collect()
    assert [(r.competition_code, str(r.extraction_date), r.endpoint) for r in got] == [("WC", DAY1, "teams")]


def test_daily_refresh_publishes_models_and_stops_on_bad_files(spark):
    snaps = b.snapshot_frame(spark, LANDING)
    state = _empty_state(spark)
    good = loads.daily_refresh(spark, state, snaps, ["WC"], DAY1, "2026-06-13 07:00:00",
                               tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = good.checks.collect()
    # Match 1 is unplayed in this made-up landing, so only match 2 gives results; all tests pass.
    assert len(rows) == 21 and all(r.passed for r in rows)
    assert spark.sql("SELECT count(*) FROM fct_matches").first()[0] == 2
    with pytest.raises(loads.LoadFailed):
        loads.daily_refresh(spark, good.load.state, snaps, ["WC"], DAY2, "2026-06-14 07:00:00",
                            tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert spark.sql("SELECT count(*) FROM fct_matches").first()[0] == 2
    assert str(loads.newest_accepted_date(snaps, ["WC"])) == DAY1
    assert loads.newest_accepted_date(snaps, ["XX"]) is None


def test_daily_refresh_raises_after_writing_a_failed_check(spark):
    # Made-up landing: the status is none of the accepted ones.
    snaps = b.snapshot_frame(spark, [b.row("WC", DAY1, "matches", {"matches": [b.match(1, status="ABANDONED")]})])
    with pytest.raises(DataQualityError) as failure:
        loads.daily_refresh(spark, _empty_state(spark), snaps, ["WC"], DAY1, "2026-06-13 07:00:00",
                            tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = failure.value.results.collect()
    assert len(rows) == 21
    assert {(r.column_name, r.check_name) for r in rows if not r.passed} == {("status", "accepted_values")}
    assert spark.sql("SELECT status FROM stg_matches").first()[0] == "ABANDONED"


def test_published_models_see_rows_added_later(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables.init_raw_tables(spark, root)
    assert {r.row_count for r in models.run_publish_models(spark, root).collect()} == {0}
    team = spark.createDataFrame([(1, "WC", "Upper Village")], "id long, competition_code string, name string")
    empty = tables.empty_table(spark, "team_records")
    empty.unionByName(team, allowMissingColumns=True).write.mode("append").parquet(tables.table_path(root, "team_records"))
    assert [tuple(r) for r in spark.sql("SELECT team_id, team_name FROM stg_teams").collect()] == [(1, "Upper Village")]


def test_codes_without_a_folder_load_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables.init_raw_tables(spark, root)
    b.snapshot_frame(spark, LANDING).write.parquet(tables.table_path(root, "snapshot_files"))
    for job in (loads.run_snapshot_read, loads.run_snapshot_load, loads.run_load_audit_append, loads.run_backfill_load):
        assert job(spark, root, codes=["XX"]).count() == 0


@pytest.mark.parametrize("as_files", [True, False])
def test_landed_documents_can_be_loaded(spark, as_files):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    documents = [r for r in LANDING if str(r[2]) == DAY1]
    if as_files:
        for path, *_, body in documents:
            os.makedirs(os.path.dirname(f"{store}/{path}"), exist_ok=True)
            with open(f"{store}/{path}", "w", encoding="utf-8") as file:
                file.write(body)
        landed = snapshots.read_json_files(spark, store)
    else:
        snapshots.land_documents(b.snapshot_frame(spark, documents), f"{store}/documents")
        landed = snapshots.read_landed(spark, f"{store}/documents")
    result = loads.snapshot_load(spark, _empty_state(spark), landed, ["WC"], DAY1, "2026-06-13 07:00:00",
                                 tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert not result.failed and result.log.count() == 4
    assert sorted(r.id for r in result.state.read(spark, "matches").collect()) == [1, 2]


def test_change_log_lists_inserts_and_real_updates(spark):
    from touchline.operators import documents as d
    from touchline.operators import merge
    prior = spark.createDataFrame([
        (1, "WC", None, None, None, None, None, "TIMED", None, None, None, 10, "A", 11, "B", None, None, None,
         "{}", None),
        (2, "WC", None, None, None, None, None, "FINISHED", None, None, None, 12, "C", 13, "D", 1, 0, "HOME_TEAM",
         "{}", None)], schemas.MATCH_RECORDS)
    body = {"matches": [b.match(1, status="FINISHED", score=(0, 0), winner="DRAW"),
                        b.match(2, home=(12, "C"), away=(13, "D"), score=(1, 0), winner="HOME_TEAM"),
                        b.match(3)]}
    batch = d.flatten_matches(d.parse_documents(b.snapshot_frame(spark, [b.row("WC", DAY1, "matches", body)])))
    new = merge.upsert(prior, batch, "id", loads.MATCH_UPDATE_COLS,
                       ["extraction_date", "fetched_at", "file_path", "position"], "2026-06-13 07:00:00")
    got = {r.id: (r.change_type, r.old_status, r.new_status) for r in
           loads.match_changes(prior, new, batch.select("id")).collect()}
    assert got == {1: ("update", "TIMED", "FINISHED"), 3: ("insert", None, "FINISHED")}


def test_snapshot_selection_uses_folder_codes_exactly(spark):
    rows = [b.row("WC", DAY1, "matches", {"competition": {"code": "XX"}, "matches": []}),
            b.row("wc", DAY1, "teams", {"teams": []}),
            b.row("WC", DAY2, "teams", {"teams": []}),
            b.row("CL", DAY1, "teams", "{broken")]
    got = loads.read_snapshots(b.snapshot_frame(spark, rows), ["WC", "CL"], DAY1).collect()
    assert sorted((r.competition_code, r.endpoint) for r in got) == [("CL", "teams"), ("WC", "matches")]
    assert loads.read_snapshots(b.snapshot_frame(spark, rows), ["BSA"], DAY1).count() == 0
