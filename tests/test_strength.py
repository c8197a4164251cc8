"""Strength and outcome models: exact checks against numpy and held-out quality, on small made-up matches."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from touchline import schemas
from touchline.plans import strength


def _matches(spark, n=400, seed=3):
    """Made-up league: six teams whose strengths decide results, plus odd rows."""
    rng = random.Random(seed)
    power = {1: 2.0, 2: 1.6, 3: 1.2, 4: 1.0, 5: 0.7, 6: 0.5}
    rows = []
    start = dt.datetime(2025, 8, 1, 18, 0)
    for i in range(n):
        home, away = rng.sample(sorted(power), 2)
        hg = np.random.default_rng(seed + i).poisson(1.3 * power[home] / power[away] ** 0.5)
        ag = np.random.default_rng(seed + 10_000 + i).poisson(1.0 * power[away] / power[home] ** 0.5)
        winner = "HOME_TEAM" if hg > ag else "AWAY_TEAM" if ag > hg else "DRAW"
        kickoff = start + dt.timedelta(days=i // 3, hours=i % 3)
        rows.append((i + 1, "L1", "League", 1, None, None, kickoff, "FINISHED", 1, "REGULAR_SEASON", None,
                     home, f"T{home}", away, f"T{away}", int(hg), int(ag), winner, None, kickoff))
    rows += [
        (10_001, "L1", "League", 1, None, None, start + dt.timedelta(days=200), "SCHEDULED", 1, "REGULAR_SEASON",
         None, 1, "T1", 6, "T6", None, None, None, None, None),
        (10_002, "L1", "League", 1, None, None, start, "FINISHED", 1, "REGULAR_SEASON", None,
         None, None, 2, "T2", 1, 0, "HOME_TEAM", None, None),
        (10_003, "L1", "League", 1, None, None, start, "FINISHED", 1, "REGULAR_SEASON", None,
         3, "T3", 3, "T3", 1, 1, "DRAW", None, None),
    ]
    return spark.createDataFrame(rows, schemas.MATCH_RECORDS)


def test_ranking_equals_exact_linear_solve(spark):
    matches = _matches(spark, n=120)
    got = {r.team_id: (r.score, r.rank) for r in strength.team_strength_ranking(matches).collect()}
    decided = [r for r in matches.collect() if r.status == "FINISHED" and r.home_team_id and r.away_team_id
               and r.home_team_id != r.away_team_id]
    ids = sorted({t for r in decided for t in (r.home_team_id, r.away_team_id)})
    ix = {t: i for i, t in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for r in decided:
        h, a = ix[r.home_team_id], ix[r.away_team_id]
        if r.winner == "HOME_TEAM":
            w[a, h] += 1
        elif r.winner == "AWAY_TEAM":
            w[h, a] += 1
        elif r.winner == "DRAW":
            w[h, a] += 0.5
            w[a, h] += 0.5
    out = w.sum(axis=1, keepdims=True)
    p = np.where(out > 0, w / np.where(out > 0, out, 1), 1.0 / len(ids))
    x = np.linalg.solve(np.eye(len(ids)) - 0.85 * p.T, np.full(len(ids), 0.15 / len(ids)))
    assert sorted(got) == ids
    for t in ids:
        assert got[t][0] == pytest.approx(x[ix[t]], abs=1e-9)
    for t, (score, rank) in got.items():
        assert rank == 1 + sum(1 for other, _ in got.values() if other > score)


def test_goal_model_orders_teams_by_strength(spark):
    fit = {r.team_id: r for r in strength.goal_strength_model(_matches(spark)).collect()}
    attack = sorted(fit, key=lambda t: -fit[t].attack)
    assert attack[0] == 1 and attack[-1] in (5, 6)
    assert fit[1].home_advantage > 1.0


def test_outcome_model_beats_class_rates_where_results_follow_form(spark):
    matches = _matches(spark, n=600)
    model_loss, base_loss = strength.outcome_log_loss(matches, cutoff="2026-01-01", until="2027-01-01")
    assert model_loss < base_loss
    preds = strength.outcome_model(matches, cutoff="2026-01-01").collect()
    assert [p.match_id for p in preds] == [10_001]
    assert preds[0].p_home_win + preds[0].p_draw + preds[0].p_away_win == pytest.approx(1.0, abs=1e-9)


def test_style_clusters_cover_every_team(spark):
    out = strength.team_style_clusters(_matches(spark), k=2).collect()
    assert sorted(r.team_id for r in out) == [1, 2, 3, 4, 5, 6]
    assert {r.cluster for r in out} <= {0, 1}


def test_outcome_model_says_when_it_has_not_converged(spark):
    features = strength.outcome_features(_matches(spark))
    with pytest.raises(RuntimeError, match="converged"):
        strength.fit_outcome_model(features, "2027-01-01", max_iterations=1)


def test_ranks_over_ranges_of_scores(spark):
    scores = [(k, float(k * 7 % 40)) for k in range(200)]
    found = strength.ranked(spark.createDataFrame(scores, "team_id long, score double").repartition(5)).collect()
    assert sorted(map(tuple, found)) == [(k, s, 1 + sum(other > s for _, other in scores)) for k, s in scores]
    assert strength.ranked(spark.createDataFrame([], "team_id long, score double")).collect() == []
