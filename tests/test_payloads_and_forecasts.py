"""Field profiles, repaired matches, ratings and season projections against plain Python, on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections import defaultdict

import pytest
from touchline import schemas
from touchline.plans import forecasts

DAY1, DAY2 = "2026-06-12", "2026-06-13"


def deep(levels: int):
    value = True
    for _ in range(levels):
        value = {"in": [value]}
    return value


def match_row(mid, payload, **own) -> tuple:
    """A stored match that froze without teams, kickoff or season."""
    values = {"id": mid, "competition_code": "WC", "status": "TIMED", "raw_payload": payload, **own}
    return tuple(values.get(name) for name in schemas.MATCH_RECORDS.names)


def game(mid, code, home, away, winner=None, when="2026-01-01 12:00:00", status="FINISHED", season=1) -> tuple:
    values = {"id": mid, "competition_code": code, "season_id": season, "home_team_id": home, "away_team_id": away, "winner": winner,
              "status": status, "utc_date": when and dt.datetime.fromisoformat(when)}
    return tuple(values.get(name) for name in schemas.MATCH_RECORDS.names)


def test_ratings_replay_each_competition_alone(spark):
    winners = ["HOME_TEAM", "DRAW", "AWAY_TEAM", None]
    games = [game(i, ("A", "B", None)[i % 3], i % 7, i * 3 % 5, winners[i % 11 % 4], None if i % 13 == 0 else f"2026-01-{1 + i * 7 % 28:02d} 12:00:00")
             for i in range(200)]
    expected = {}
    order = sorted(games, key=lambda g: (g[6] is not None, g[6], g[0]) if g[6] else (False, g[0]))
    for g in order:
        code, home, away, winner = g[1], g[11], g[13], g[17]
        if winner is None or home == away:
            continue
        (rh, nh), (ra, na) = (expected.get((code, t), (1500.0, 0)) for t in (home, away))
        gained = 20 * ({"HOME_TEAM": 1, "DRAW": 0.5, "AWAY_TEAM": 0}[winner] - 1 / (1 + 10 ** ((ra - rh) / 400)))
        expected[code, home], expected[code, away] = (rh + gained, nh + 1), (ra - gained, na + 1)
    found = forecasts.elo_ratings_by_competition(spark.createDataFrame(games, schemas.MATCH_RECORDS).repartition(6)).collect()
    assert {(r.competition_code, r.team_id): (pytest.approx(r.rating), r.matches) for r in found} == expected


def test_projection_equals_all_possible_endings(spark):
    later = dict(when="2027-01-05 12:00:00", status="TIMED")
    games = [game(1, "A", 1, 2, "HOME_TEAM"), game(2, "A", 3, 1, "DRAW"), game(3, "A", 2, 3, "HOME_TEAM"), game(4, "A", 1, 2, "AWAY_TEAM", season=0),
             game(5, "A", 1, 3, **later), game(6, "A", 2, 1, **later), game(7, "A", 3, 2, **later), game(8, "A", 4, 2, **later),
             game(9, "A", 1, 2, when="2026-01-05 12:00:00", status="TIMED"), game(10, "A", 1, 1, **later), game(11, "B", 8, 9, **later)]
    found = {(r.competition_code, r.team_id): r for r in forecasts.season_projection(
        spark.createDataFrame(games, schemas.MATCH_RECORDS)).collect()}
    fixtures, shares = [(1, 3), (2, 1), (3, 2), (4, 2)], (0.5, 0.25, 0.25)
    title, mean = defaultdict(float), defaultdict(float)
    for ends in itertools.product(range(3), repeat=4):
        points, chance = {1: 4, 2: 3, 3: 1, 4: 0}, 1.0
        for (h, a), end in zip(fixtures, ends):
            chance *= shares[end]
            points[h] += (3, 1, 0)[end]
            points[a] += (0, 1, 3)[end]
        best = [t for t in points if points[t] == max(points.values())]
        for t in points:
            mean[t] += chance * points[t]
            title[t] += chance * (t in best) / len(best)
    assert sorted(found) == [("A", 1), ("A", 2), ("A", 3), ("A", 4), ("B", 8), ("B", 9)]
    for t in mean:
        row = found["A", t]
        assert row.expected_points == pytest.approx(mean[t]) and row.p_title == pytest.approx(title[t], abs=0.02)
    assert [(found["A", t].points, found["A", t].remaining) for t in (1, 2, 3, 4)] == [(4, 2), (3, 3), (1, 2), (0, 1)]
    assert sum(found["A", t].p_title for t in mean) == pytest.approx(1) and found["B", 8].expected_points == pytest.approx(4 / 3)
