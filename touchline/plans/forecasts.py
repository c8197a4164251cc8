"""Ratings replayed match by match, and seasons played to their end many times.

Competitions and seasons are independent of each other, so each is one unit of work that Spark places; within one, only
its teams' ratings or points are in memory.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.plans import models as m
from touchline.sources import tables

# Spark ships this module's functions with each task, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START_RATING, MOST_GAINED, RATING_SCALE = 1500.0, 20.0, 400.0
AS_OF = "2026-12-31 07:00:00"
#: Times each season is played to its end. A chance is then off by 0.0036 or less in two of three cases.
PLAYED = 20_000
#: Times played at once.
BLOCK = 1_000


def between_known_teams(matches: DataFrame) -> DataFrame:
    return m.stg_matches(matches).where("home_team_id <> away_team_id")


# Elo ratings -------------------------------------------------------------------

def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ratings after each competition's last match, from matches sorted by competition and kickoff."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for code, games in groupby(rows, key=itemgetter(0)):
        ratings: dict[int, float] = {}
        played: dict[int, int] = {}
        for _, home, away, scored in games:
            ahead = ratings.setdefault(away, START_RATING) - ratings.setdefault(home, START_RATING)
            gained = MOST_GAINED * (scored - 1 / (1 + 10 ** (ahead / RATING_SCALE)))
            ratings[home] += gained
            ratings[away] -= gained
            for team in (home, away):
                played[team] = played.get(team, 0) + 1
        yield pa.record_batch([pa.array([code] * len(ratings), pa.string()), pa.array(list(ratings), pa.int64()),
                               pa.array(list(ratings.values())), pa.array([played[t] for t in ratings], pa.int64())],
                              ["competition_code", "team_id", "rating", "matches"])


def elo_ratings_by_competition(matches: DataFrame) -> DataFrame:
    """Each team's rating in each competition after all its decided matches there, in kickoff order.

    Matches without a kickoff come first, and matches at the same time follow their ids. Matches without a competition
    form one of their own. A competition's matches pass through one task, which keeps only the ratings.
    """
    scored = F.when(F.col("winner") == fb.HOME_TEAM, 1.0).when(F.col("winner") == fb.DRAW, 0.5).when(F.col("winner") == fb.AWAY_TEAM, 0.0)
    games = between_known_teams(matches).where("is_finished").withColumn("scored", scored).where("scored IS NOT NULL")
    ordered = games.select("competition_code", "match_date", "match_id", "home_team_id", "away_team_id", "scored").repartition(
        "competition_code").sortWithinPartitions("competition_code", "match_date", "match_id")
    return ordered.select("competition_code", "home_team_id", "away_team_id", "scored").mapInArrow(
        replay, "competition_code string, team_id long, rating double, matches long")


# Season projection ---------------------------------------------------------------

def play_out(points: np.ndarray, home: np.ndarray, away: np.ndarray, shares: np.ndarray, seed: int) -> np.ndarray:
    """Each team's chance to have the most points in the end; level leaders share a title.

    ``home`` and ``away`` are the places of the remaining fixtures' teams in ``points``.
    """
    rng, titles = np.random.default_rng(seed), np.zeros(len(points))
    for _ in range(PLAYED // BLOCK):
        final = np.repeat(points[:, None], BLOCK, axis=1)
        for h, a in zip(home.tolist(), away.tolist()):
            drawn = rng.random(BLOCK)
            won, lost = drawn < shares[0], drawn >= shares[0] + shares[1]
            final[h] += np.where(won, 3, ~lost)
            final[a] += np.where(lost, 3, ~won)
        leads = final == final.max(axis=0)
        titles += (leads / leads.sum(axis=0)).sum(axis=1)
    return titles / (PLAYED // BLOCK * BLOCK)


def play_seasons(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for season in frame.itertuples(index=False):
            teams = pd.DataFrame([t.asDict() if hasattr(t, "asDict") else t for t in season.teams]).sort_values("team_id")
            fixtures = np.array([(f["home"], f["away"]) for f in season.fixtures])
            fixtures = fixtures[np.lexsort(fixtures.T)]
            home, away = np.searchsorted(teams["team_id"], fixtures.T)
            seed = zlib.crc32(f"{season.competition_code}/{season.season_id}".encode())
            chances = play_out(teams["points"].to_numpy(), home, away, np.array([season.home_share, season.draw_share]), seed)
            expected = teams["points"] + np.bincount(home, minlength=len(teams)) * (3 * season.home_share + season.draw_share) + np.bincount(
                away, minlength=len(teams)) * (3 * season.away_share + season.draw_share)
            yield teams.assign(competition_code=season.competition_code, season_id=season.season_id, expected_points=expected,
                               p_title=chances)[["competition_code", "season_id", "team_id", "points", "remaining", "expected_points", "p_title"]]


def season_projection(matches: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Expected final points and the chance to finish first, for every team of a season with fixtures to come.

    A remaining fixture ends as the competition's finished matches did: with a home win, a draw or an away win in the
    same shares, or a third each where there are none. Expected points are exact; chances come from playing each season
    PLAYED times, with random numbers that depend on the season alone.
    """
    season = ["competition_code", "season_id"]
    games = between_known_teams(matches).where("competition_code IS NOT NULL AND season_id IS NOT NULL")
    to_come = F.col("status").isin("SCHEDULED", "TIMED") & (F.col("match_date") >= F.lit(as_of).cast("timestamp_ntz"))
    fixtures = games.where(to_come).select(*season, F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"))
    coming = fixtures.groupBy(season).agg(F.collect_list(F.struct("home", "away")).alias("fixtures"))

    played = m.team_sides(games, ["season_id"]).select(*season, "team_id", F.col("points_earned").alias("points"), F.lit(0).alias("remaining"))
    ahead = fixtures.select(*season, F.explode(F.array("home", "away")).alias("team_id"), F.lit(0).alias("points"), F.lit(1).alias("remaining"))
    teams = played.unionByName(ahead).groupBy(*season, "team_id").agg(
        F.sum("points").cast("long").alias("points"), F.sum("remaining").cast("long").alias("remaining"))
    listed = teams.groupBy(season).agg(F.collect_list(F.struct("team_id", "points", "remaining")).alias("teams"))

    results = [(fb.HOME_TEAM, "home_share"), (fb.DRAW, "draw_share"), (fb.AWAY_TEAM, "away_share")]
    shares = games.where("is_finished").groupBy("competition_code").agg(
        *(F.count_if(F.col("winner") == w).alias(name) for w, name in results)).withColumn("all", F.expr("home_share + draw_share + away_share"))
    third = F.lit(1 / 3)
    return coming.join(listed, season).join(shares, "competition_code", "left").select(
        *season, "fixtures", "teams",
        *(F.when(F.col("all") > 0, F.col(name) / F.col("all")).otherwise(third).alias(name) for _, name in results)).mapInPandas(
        play_seasons, "competition_code string, season_id long, team_id long, points long, remaining long, expected_points double, p_title double")


def run_elo_ratings_by_competition(spark: SparkSession, root: str) -> DataFrame:
    return elo_ratings_by_competition(tables.matches(spark, root))


def run_season_projection(spark: SparkSession, root: str) -> DataFrame:
    return season_projection(tables.matches(spark, root))
