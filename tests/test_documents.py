"""Document validation and flattening against plain-Python versions of the same rules."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from touchline.functions import variant
from touchline.operators import documents as d
from touchline.sources import tables

DAY = "2026-06-12"


def _docs(spark, rows):
    return d.parse_documents(b.snapshot_frame(spark, rows))


# Each case is made up for the test; several are deliberately broken documents.
CASES = [
    ("ok", "matches", {"matches": [b.match(1), b.match(2, score=(1, 1), winner="DRAW")]}, None),
    ("empty", "matches", {"matches": []}, None),
    ("absent_list", "matches", {"competition": {"name": "x"}}, None),
    ("null_list", "teams", {"teams": None}, None),
    ("truncated", "matches", '{"matches": [{"id": 1, ', "malformed_json"),
    ("repeated_key", "matches", '{"matches": [], "matches": []}', "malformed_json"),
    ("top_array", "teams", "[1, 2]", "malformed_json"),
    ("number_list", "matches", {"matches": 5}, "not_a_list"),
    ("no_id", "matches", {"matches": [b.match(1), {k: v for k, v in b.match(2).items() if k != "id"}]}, "missing_id"),
    ("null_id", "teams", {"teams": [b.team(None, "Nobody")]}, "missing_id"),
    ("bool_score", "matches", {"matches": [b.match(1, score=(True, 0))]}, "wrong_type"),
    ("text_id", "teams", {"teams": [b.team("7", "Seven")]}, "wrong_type"),
    ("number_name", "teams", {"teams": [b.team(7, "Seven", tla=12)]}, "wrong_type"),
    ("bad_date", "matches", {"matches": [b.match(1, utc="2026-13-45T99:00:00Z")]}, "wrong_type"),
    ("fraction_score", "matches", {"matches": [b.match(1, score=(2.5, 0))]}, None),
    ("long_name", "teams", {"teams": [b.team(7, "N" * 101)]}, "too_long"),
    ("long_tla", "teams", {"teams": [b.team(7, "Seven", tla="ABCDEFGHIJK")]}, "too_long"),
    ("group_table_number", "standings", {"season": {"id": 1}, "standings": [{"stage": "S", "table": 3}]},
     "not_a_list"),
    ("season_text", "scorers", {"season": {"id": "2026"}, "scorers": [b.scorer(1, "P", 10, 3)]}, "wrong_type"),
    ("no_season", "scorers", {"scorers": [b.scorer(1, "P", 10, None)]}, None),
    ("standings_ok", "standings", {"season": {"id": 1}, "standings": [
        {"stage": "GROUP_STAGE", "group": "GROUP_A", "table": [b.standing_entry(1, 10, "A")]},
        {"stage": "GROUP_STAGE", "group": "GROUP_B", "table": []}]}, None),
    ("score_null", "matches", {"matches": [b.match(1) | {"score": None}]}, None),
    ("score_absent", "matches", {"matches": [{k: v for k, v in b.match(1).items() if k != "score"}]}, None),
]


def test_rejection_reasons_match_reference(spark):
    rows = [b.row("WC", DAY, endpoint, body, path=f"case/{name}.json") for name, endpoint, body, _ in CASES]
    got = {r.file_path: r.reason for r in d.validate_documents(_docs(spark, rows)).collect()}
    for (name, endpoint, body, expected), row in zip(CASES, rows):
        assert b.reference_reason(endpoint, row[-1]) == expected, name
        assert got[f"case/{name}.json"] == expected, name


def test_input_rows_count_entries_over_groups(spark):
    rows = [b.row("WC", DAY, e, body, path=f"case/{n}.json") for n, e, body, _ in CASES]
    got = {r.file_path: r.records for r in d.validate_documents(_docs(spark, rows)).collect()}
    assert got["case/ok.json"] == 2
    assert got["case/empty.json"] == 0
    assert got["case/absent_list.json"] == 0
    assert got["case/standings_ok.json"] == 1
    assert got["case/truncated.json"] == 0


def test_flatten_matches_against_reference(spark):
    elements = [b.match(1, utc="2026-06-12T18:00:00+03:00", score=(2.5, -2.5), unknown_field={"x": None}),
                b.match(1, status="TIMED", score=(None, None), winner=None),
                b.match(2, home=None, away=(12, "  Spaced  Name "), season=None),
                {k: v for k, v in b.match(3).items() if k != "score"}]
    body = {"matches": elements}
    rows = [b.row("WC", DAY, "matches", body)]
    got = d.flatten_matches(_docs(spark, rows)).orderBy("position").collect()
    want = b.reference_match_rows("WC", rows[0][-1])
    assert len(got) == len(want) == 4
    for g, w in zip(got, want):
        assert g.position == w[0] and g.id == w[1] and g.competition_code == "WC"
        assert g.competition_name == w[3] and g.season_id == w[4]
        assert (None if g.season_start_date is None else g.season_start_date.isoformat()) == w[5]
        assert (None if g.utc_date is None else str(g.utc_date)) == w[7]
        assert (g.status, g.matchday, g.stage, g.group_name) == (w[8], w[9], w[10], w[11])
        assert (g.home_team_id, g.home_team_name, g.away_team_id, g.away_team_name) == w[12:16]
        assert (g.home_score, g.away_score, g.winner) == w[16:19]
        assert json.loads(g.raw_payload) == w[19]
    assert (got[0].home_score, got[0].away_score) == (3, -3)
    assert str(got[0].utc_date) == "2026-06-12 18:00:00"


def test_flatten_scorers_zero_fills_and_uses_envelope_season(spark):
    body = {"season": {"id": 7}, "scorers": [b.scorer(1, "A", 10, 5, 3, 1), b.scorer(99, "B", 1, None),
                                             {"player": {"id": 5}, "goals": 0}]}
    got = d.flatten_scorers(_docs(spark, [b.row("WC", DAY, "scorers", body)])).orderBy("position").collect()
    assert [(r.season_id, r.player_id, r.goals, r.assists, r.penalties) for r in got] == [
        (7, 1, 5, 3, 1), (7, 99, 0, 0, 0), (7, 5, 0, 0, 0)]
    assert json.loads(got[1].raw_payload)["assists"] is None


def test_flatten_standings_two_levels(spark):
    body = {"standings": [
        {"stage": "GROUP_STAGE", "type": "TOTAL", "group": "GROUP_A",
         "table": [b.standing_entry(1, 10, "A"), b.standing_entry(2, 11, "B")]},
        {"stage": "GROUP_STAGE", "type": "HOME", "group": "GROUP_B", "table": []},
        {"stage": "GROUP_STAGE", "type": "AWAY", "group": "GROUP_C", "table": [b.standing_entry(1, 12, "C")]}]}
    got = d.flatten_standings(_docs(spark, [b.row("WC", DAY, "standings", body)])).collect()
    keys = sorted((r.group_position, r.entry_position, r.group_name, r.team_id, r.season_id) for r in got)
    assert keys == [(0, 0, "GROUP_A", 10, None), (0, 1, "GROUP_A", 11, None), (2, 0, "GROUP_C", 12, None)]


def test_rejected_documents_are_not_flattened(spark):
    rows = [b.row("WC", DAY, "matches", {"matches": [b.match(1)]}, path="a.json"),
            b.row("WC", DAY, "matches", {"matches": [b.match(2, score=(True, 1))]}, path="b.json")]
    got = d.flatten_matches(_docs(spark, rows)).select("file_path").distinct().collect()
    assert [r.file_path for r in got] == ["a.json"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_tables_against_reference(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    snaps = tables.snapshot_files(spark, root)
    bodies = snaps.select("file_path", "endpoint", "body").collect()
    want = {r.file_path: b.reference_reason(r.endpoint, r.body) for r in bodies}
    got = {r.file_path: r.reason for r in d.validate_documents(d.parse_documents(snaps)).collect()}
    assert got == want
    flat = d.flatten_matches(d.parse_documents(snaps)).agg(F.count(F.lit(1))).first()[0]
    expected = sum(len(json.loads(r.body).get("matches") or []) for r in bodies
                   if r.endpoint == "matches" and want[r.file_path] is None)
    assert flat == expected


def test_typed_reads_agree_with_validation(spark):
    values = [('"2026"', "date", None), ('"2026-06-12Tjunk"', "date", None), ('"2026-06-12"', "date", "2026-06-12"),
              ("3000000000", "int", None), ("2.4999999", "int", "2"), ("2.5", "int", "3"), ('"2026-06-12"', "timestamp", None)]
    for text, kind, expected in values:
        doc = spark.range(1).select(F.parse_json(F.lit(f'{{"x": {text}}}')).alias("doc"))
        row = doc.select(variant.read_field(F.col("doc"), "$.x", kind).cast("string").alias("value"),
                         variant.wrong_type(F.col("doc"), "$.x", kind).alias("wrong")).first()
        assert (row.value, row.wrong) == (expected, expected is None)


def test_teams_are_flattened_with_their_payload(spark):
    odd = {"id": 5.5, "name": None, "founded": "1900"}
    rows = [b.row("WC", "2026-06-12", "teams", {"teams": [b.team(701, "Upper Village", founded=1900.5), b.team(702, "Lower", tla=None)]}),
            b.row("PL", "2026-06-12", "teams", {"teams": [odd]}), b.row("BSA", "2026-06-12", "teams", {"teams": None})]
    found = d.flatten_teams(d.parse_documents(b.snapshot_frame(spark, rows))).orderBy("position").collect()
    assert [(r.position, r.id, r.competition_code, r.name, r.short_name, r.tla, r.crest_url, r.website, r.founded, r.club_colors, r.venue)
            for r in found] == [
        (0, 701, "WC", "Upper Village", "Upper Vill", "ABC", "https://crest.invalid/701", None, 1901, "Red", "Ground"),
        (1, 702, "WC", "Lower", "Lower", None, "https://crest.invalid/702", None, 1900, "Red", "Ground")]
    assert json.loads(found[1].raw_payload) == b.team(702, "Lower", tla=None)
