"""Approximate and payload queries against exact brute-force answers on sf0.01 and the odd tables."""

from __future__ import annotations

import json
import math

import pytest

from tests.frames import duckdb_result
from touchline.plans import diagnostics, monitoring

FINISHED_GOALS = """
SELECT competition_code, coalesce(home_score, 0) + coalesce(away_score, 0) AS goals,
       coalesce(home_score, 0) AS h, coalesce(away_score, 0) AS a
FROM match_records WHERE status = 'FINISHED'"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_teams_within_bound(spark, request, folder):
    root = request.getfixturevalue(folder)
    _, exact = duckdb_result(root, """
        SELECT competition_code, count(DISTINCT t) FROM (
          SELECT competition_code, home_team_id AS t FROM match_records
          UNION ALL SELECT competition_code, away_team_id FROM match_records) GROUP BY competition_code""")
    want = {c: n for c, n in exact}
    got = {r.competition_code: r.approx_teams for r in monitoring.run_approx_distinct_teams(spark, root).collect()}
    assert set(got) == set(want)
    for code, n in want.items():
        assert abs(got[code] - n) <= max(2, 0.05 * n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_goal_quantiles_within_rank_bound(spark, request, folder):
    root = request.getfixturevalue(folder)
    _, rows = duckdb_result(root, FINISHED_GOALS)
    by_comp: dict = {}
    for code, goals, _, _ in rows:
        by_comp.setdefault(code, []).append(goals)
    for r in monitoring.run_approx_goal_quantiles(spark, root).collect():
        values = by_comp[r.competition_code]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_scorelines_meet_support_bounds(spark, request, folder):
    root = request.getfixturevalue(folder)
    _, rows = duckdb_result(root, FINISHED_GOALS)
    counts: dict = {}
    totals: dict = {}
    for code, _, h, a in rows:
        counts[(code, h, a)] = counts.get((code, h, a), 0) + 1
        totals[code] = totals.get(code, 0) + 1
    got = {(r.competition_code, r.home_score, r.away_score): r.est_matches
           for r in monitoring.run_approx_frequent_scorelines(spark, root).collect()}
    for key, n in counts.items():
        if n >= 0.01 * totals[key[0]]:
            assert key in got
    for key, est in got.items():
        assert counts[key] >= 0.009 * totals[key[0]]
        assert abs(est - counts[key]) <= 0.001 * totals[key[0]]


def _payload_field(doc, path):
    cur = doc
    for part in path:
        if not isinstance(cur, dict) or part not in cur:
            return None
        cur = cur[part]
    return cur


def _as_int(value):
    if value is None or isinstance(value, bool):
        return None
    return int(math.floor(abs(value) + 0.5)) * (1 if value >= 0 else -1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_payload_consistency_against_python(spark, request, folder):
    root = request.getfixturevalue(folder)
    _, rows = duckdb_result(root, """
        SELECT id, strftime(utc_date, '%Y-%m-%d %H:%M:%S'), status, home_team_id, away_team_id,
               home_score, away_score, winner, raw_payload FROM match_records""")
    want = set()
    for mid, kick, status, hid, aid, hs, as_, winner, payload in rows:
        try:
            doc = json.loads(payload) if payload is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            want.add((mid, "raw_payload"))
            continue
        utc = _payload_field(doc, ["utcDate"])
        pairs = [("utc_date", kick, None if utc is None else utc[:19].replace("T", " ")),
                 ("status", status, _payload_field(doc, ["status"])),
                 ("home_team_id", hid, _as_int(_payload_field(doc, ["homeTeam", "id"]))),
                 ("away_team_id", aid, _as_int(_payload_field(doc, ["awayTeam", "id"]))),
                 ("home_score", hs, _as_int(_payload_field(doc, ["score", "fullTime", "home"]))),
                 ("away_score", as_, _as_int(_payload_field(doc, ["score", "fullTime", "away"]))),
                 ("winner", winner, _payload_field(doc, ["score", "winner"]))]
        want |= {(mid, name) for name, col, val in pairs if col != val}
    got = {(r.id, r.column_name) for r in diagnostics.run_payload_consistency(spark, root).collect()}
    assert got == want
