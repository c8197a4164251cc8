"""The seven models over the raw tables: staging, team results and marts.

Every model is a function from DataFrames to a lazy DataFrame, so the models
behave like views: they read the raw tables as they are when an action runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.sources import tables

STG_MATCH_COLUMNS = [
    "match_id", "competition_code", "competition_name", "season_id", "season_start_date",
    "season_end_date", "match_date", "status", "matchday", "stage", "group_name", "home_team_id",
    "home_team_name", "away_team_id", "away_team_name", "home_score", "away_score", "winner",
    "is_finished", "winner_name", "total_goals", "extracted_at",
]

RESULT_COLUMNS = [
    "match_id", "competition_code", "match_date", "stage", "group_name", "matchday", "team_id",
    "team_name", "opponent_id", "opponent_name", "goals_scored", "goals_conceded", "home_away",
    "result", "points_earned",
]


def stg_matches(matches: DataFrame) -> DataFrame:
    """Raw matches with renamed keys, zero-filled scores and derived flags; every row kept."""
    home = fb.zero_fill("home_score")
    away = fb.zero_fill("away_score")
    return matches.select(
        F.col("id").alias("match_id"), "competition_code", "competition_name", "season_id",
        "season_start_date", "season_end_date", F.col("utc_date").alias("match_date"), "status",
        "matchday", "stage", "group_name", "home_team_id", "home_team_name", "away_team_id",
        "away_team_name", home.alias("home_score"), away.alias("away_score"), "winner",
        fb.is_finished("status").alias("is_finished"), fb.winner_name().alias("winner_name"),
        (home + away).alias("total_goals"), "extracted_at",
    )


def stg_teams(teams: DataFrame) -> DataFrame:
    """Raw teams with renamed keys; address, website and payload dropped."""
    return teams.select(
        F.col("id").alias("team_id"), "competition_code", F.col("name").alias("team_name"),
        "short_name", "tla", "crest_url", "founded", "club_colors", "venue", "extracted_at",
    )


def stg_standings(standings: DataFrame) -> DataFrame:
    """Raw standings entries with the surrogate key renamed; figures pass through."""
    return standings.select(
        F.col("id").alias("standing_id"), "competition_code", "season_id", "stage", "group_name",
        "position", "team_id", "team_name", "played_games", "won", "draw", "lost", "points",
        "goals_for", "goals_against", "goal_difference", "extracted_at",
    )


def stg_scorers(scorers: DataFrame) -> DataFrame:
    """Raw scorer entries with the surrogate key renamed and counters zero-filled."""
    return scorers.select(
        F.col("id").alias("scorer_id"), "competition_code", "season_id", "player_id", "player_name",
        "player_nationality", "team_id", "team_name", fb.zero_fill("goals").alias("goals"),
        fb.zero_fill("assists").alias("assists"), fb.zero_fill("penalties").alias("penalties"),
        "extracted_at",
    )


def team_sides(stg: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Two rows per finished match, one from each team's perspective.

    Both perspectives come from a single scan through ``inline`` of a two-element
    array, so the plan has no union and no shuffle. ``extra`` carries further
    match columns (for example ``season_id``) through unchanged.
    """
    extra = extra or []
    winner = F.col("winner")

    def side(team: str, opponent: str, own: str, other: str, tag: str):
        result = fb.side_result(winner, own, other)
        return F.struct(
            F.col(f"{team}_team_id").alias("team_id"), F.col(f"{team}_team_name").alias("team_name"),
            F.col(f"{opponent}_team_id").alias("opponent_id"),
            F.col(f"{opponent}_team_name").alias("opponent_name"),
            F.col(f"{team}_score").alias("goals_scored"), F.col(f"{opponent}_score").alias("goals_conceded"),
            F.lit(tag).alias("home_away"), result.alias("result"),
            fb.points_for(result).alias("points_earned"),
        )

    keep = ["match_id", "competition_code", "match_date", "stage", "group_name", "matchday"] + extra
    return (stg.where(F.col("is_finished"))
            .select(*keep, F.inline(F.array(side("home", "away", fb.HOME_TEAM, fb.AWAY_TEAM, "HOME"),
                                            side("away", "home", fb.AWAY_TEAM, fb.HOME_TEAM, "AWAY")))))


def team_match_results(stg: DataFrame) -> DataFrame:
    """One row per side of every finished match, with result and points from the winner field."""
    return team_sides(stg).select(*RESULT_COLUMNS)


def _team_lookup(teams: DataFrame, columns: dict[str, str]) -> DataFrame:
    return teams.select(F.col("id").alias("_lookup_id"), *[F.col(src).alias(dst) for src, dst in columns.items()])


def fct_matches(stg: DataFrame, teams: DataFrame) -> DataFrame:
    """Every match with both teams' TLA and crest looked up by id.

    The team table is a small dimension; the optimizer broadcasts it when its
    measured size is under the broadcast threshold and sort-merges otherwise.
    """
    home = _team_lookup(teams, {"tla": "home_team_tla", "crest_url": "home_team_crest"})
    away = _team_lookup(teams, {"tla": "away_team_tla", "crest_url": "away_team_crest"})
    joined = (stg.join(home, stg.home_team_id == home._lookup_id, "left").drop("_lookup_id")
              .join(away, F.col("away_team_id") == away._lookup_id, "left").drop("_lookup_id"))
    return joined.select(
        "match_id", "competition_code", "competition_name", "season_id", "match_date", "stage",
        "group_name", "matchday", "status", "home_team_id", "home_team_name", "home_team_tla",
        "home_team_crest", "away_team_id", "away_team_name", "away_team_tla", "away_team_crest",
        "home_score", "away_score", "total_goals", "winner", "winner_name", "is_finished",
        "extracted_at",
    )


def summary_aggregates() -> list:
    """Per-team aggregates shared by the tournament, competition and season summaries."""
    return [
        F.count(F.lit(1)).alias("matches_played"),
        fb.count_where(F.col("result") == fb.WIN).alias("wins"),
        fb.count_where(F.col("result") == fb.DRAW).alias("draws"),
        fb.count_where(F.col("result") == fb.LOSS).alias("losses"),
        F.sum("points_earned").cast("long").alias("total_points"),
        F.sum("goals_scored").cast("long").alias("goals_scored"),
        F.sum("goals_conceded").cast("long").alias("goals_conceded"),
        F.max("match_date").alias("last_match_date"),
    ]


def _with_averages(df: DataFrame, include_conceded_avg: bool = True) -> DataFrame:
    df = (df.withColumn("goal_difference", F.col("goals_scored") - F.col("goals_conceded"))
          .withColumn("avg_goals_scored", fb.rounded_ratio(F.col("goals_scored"), F.col("matches_played"))))
    if include_conceded_avg:
        df = df.withColumn("avg_goals_conceded",
                           fb.rounded_ratio(F.col("goals_conceded"), F.col("matches_played")))
    return df


SUMMARY_COLUMNS = [
    "team_id", "team_name", "matches_played", "wins", "draws", "losses", "total_points",
    "goals_scored", "goals_conceded", "goal_difference", "avg_goals_scored", "avg_goals_conceded",
    "last_match_date", "tla", "crest_url",
]


def competition_summary(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Per (competition, team id, team name) table with each team's rank in its competition.

    Aggregation happens before the team lookup, so the join sees one row per
    team and competition. The rank window runs over aggregated rows only.
    """
    agg = _with_averages(results.groupBy("competition_code", "team_id", "team_name")
                         .agg(*summary_aggregates()))
    lookup = teams.select(F.col("id").alias("_lookup_id"), "tla", "crest_url")
    joined = agg.join(lookup, agg.team_id == lookup._lookup_id, "left").drop("_lookup_id")
    order = Window.partitionBy("competition_code").orderBy(F.desc("total_points"), F.desc("goal_difference"))
    return joined.select("competition_code", *SUMMARY_COLUMNS, F.rank().over(order).alias("rank"))


def tournament_summary(results: DataFrame, teams: DataFrame, competition: str = "WC") -> DataFrame:
    """Per-team table of one competition over all its seasons and stages, ordered as a table."""
    scoped = results.where(F.col("competition_code") == competition)
    agg = _with_averages(scoped.groupBy("team_id", "team_name").agg(*summary_aggregates()))
    lookup = teams.select(F.col("id").alias("_lookup_id"), "tla", "crest_url")
    joined = agg.join(lookup, agg.team_id == lookup._lookup_id, "left").drop("_lookup_id")
    return (joined.select(*SUMMARY_COLUMNS)
            .orderBy(F.desc("total_points"), F.desc("goal_difference"), F.asc_nulls_last("team_id"),
                     F.asc_nulls_last("team_name")))


def build_models(matches: DataFrame, teams: DataFrame, standings: DataFrame,
                 scorers: DataFrame, competition: str = "WC") -> dict[str, DataFrame]:
    """All seven models by their published names."""
    stg_m = stg_matches(matches)
    stg_t = stg_teams(teams)
    results = team_match_results(stg_m)
    return {
        "stg_matches": stg_m,
        "stg_teams": stg_t,
        "stg_standings": stg_standings(standings),
        "stg_scorers": stg_scorers(scorers),
        "int_team_match_results": results,
        "fct_matches": fct_matches(stg_m, teams),
        "mart_world_cup_summary": tournament_summary(results, teams, competition),
    }


def models_at(spark: SparkSession, root: str, competition: str = "WC") -> dict[str, DataFrame]:
    return build_models(tables.matches(spark, root), tables.teams(spark, root),
                        tables.standings(spark, root), tables.scorers(spark, root), competition)


def publish_models(spark: SparkSession, places: dict[str, Sequence[str]]) -> DataFrame:
    """Register the raw tables and every model as temporary views and report each model's row count.

    ``places`` names the folders of each raw table. The views are kept as SQL
    text, so each query lists those folders again and sees rows added since. Row
    counts are computed through the registered names.
    """
    for name, folders in places.items():
        scans = " UNION ALL ".join("SELECT * FROM parquet.`{}`".format(f.replace("`", "``")) for f in folders)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {scans}")
    for name, statement in MODEL_SQL.items():
        # Spark writes integer division as div.
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement.replace('//', 'div')}")
    counts = [spark.sql(f"SELECT '{name}' AS model_name, count(*) AS row_count FROM {name}")
              for name in MODEL_SQL]
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out


# Path-level entry points: each reads the raw tables below ``root``.

def run_stg_matches(spark: SparkSession, root: str) -> DataFrame:
    return stg_matches(tables.matches(spark, root))


def run_stg_teams(spark: SparkSession, root: str) -> DataFrame:
    return stg_teams(tables.teams(spark, root))


def run_stg_standings(spark: SparkSession, root: str) -> DataFrame:
    return stg_standings(tables.standings(spark, root))


def run_stg_scorers(spark: SparkSession, root: str) -> DataFrame:
    return stg_scorers(tables.scorers(spark, root))


def run_team_match_results(spark: SparkSession, root: str) -> DataFrame:
    return team_match_results(stg_matches(tables.matches(spark, root)))


def run_fct_matches(spark: SparkSession, root: str) -> DataFrame:
    return fct_matches(stg_matches(tables.matches(spark, root)), tables.teams(spark, root))


def run_tournament_summary(spark: SparkSession, root: str, competition: str = "WC") -> DataFrame:
    results = team_match_results(stg_matches(tables.matches(spark, root)))
    return tournament_summary(results, tables.teams(spark, root), competition)


def run_competition_summary(spark: SparkSession, root: str) -> DataFrame:
    results = team_match_results(stg_matches(tables.matches(spark, root)))
    return competition_summary(results, tables.teams(spark, root))


def run_publish_models(spark: SparkSession, root: str) -> DataFrame:
    return publish_models(spark, {name: [tables.table_path(root, name)] for name in (
        "match_records", "team_records", "standing_records", "scorer_records")})


# SQL (DuckDB dialect) stating what each model returns, over the raw tables
# registered as views under their storage names. ``publish_models`` registers the
# statements of the seven models, and tests compare the DataFrame models with them.

STG_MATCHES_SQL = """
SELECT id AS match_id, competition_code, competition_name, season_id, season_start_date,
       season_end_date, utc_date AS match_date, status, matchday, stage, group_name,
       home_team_id, home_team_name, away_team_id, away_team_name,
       coalesce(home_score, 0) AS home_score, coalesce(away_score, 0) AS away_score, winner,
       coalesce(status = 'FINISHED', false) AS is_finished,
       CASE winner WHEN 'HOME_TEAM' THEN home_team_name WHEN 'AWAY_TEAM' THEN away_team_name
                   WHEN 'DRAW' THEN 'DRAW' END AS winner_name,
       coalesce(home_score, 0) + coalesce(away_score, 0) AS total_goals, extracted_at
FROM match_records"""

STG_TEAMS_SQL = """
SELECT id AS team_id, competition_code, name AS team_name, short_name, tla, crest_url, founded,
       club_colors, venue, extracted_at
FROM team_records"""

STG_STANDINGS_SQL = """
SELECT id AS standing_id, competition_code, season_id, stage, group_name, position, team_id,
       team_name, played_games, won, draw, lost, points, goals_for, goals_against,
       goal_difference, extracted_at
FROM standing_records"""

STG_SCORERS_SQL = """
SELECT id AS scorer_id, competition_code, season_id, player_id, player_name, player_nationality,
       team_id, team_name, coalesce(goals, 0) AS goals, coalesce(assists, 0) AS assists,
       coalesce(penalties, 0) AS penalties, extracted_at
FROM scorer_records"""

# Both perspectives of every finished match, carrying season_id for reports.
TEAM_SIDES_SQL = f"""
WITH stg AS ({STG_MATCHES_SQL})
SELECT match_id, competition_code, match_date, stage, group_name, matchday, season_id,
       home_team_id AS team_id, home_team_name AS team_name, away_team_id AS opponent_id,
       away_team_name AS opponent_name, home_score AS goals_scored, away_score AS goals_conceded,
       'HOME' AS home_away,
       CASE winner WHEN 'HOME_TEAM' THEN 'WIN' WHEN 'AWAY_TEAM' THEN 'LOSS' WHEN 'DRAW' THEN 'DRAW' END AS result,
       CASE winner WHEN 'HOME_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END AS points_earned
FROM stg WHERE is_finished
UNION ALL
SELECT match_id, competition_code, match_date, stage, group_name, matchday, season_id,
       away_team_id, away_team_name, home_team_id, home_team_name, away_score, home_score, 'AWAY',
       CASE winner WHEN 'AWAY_TEAM' THEN 'WIN' WHEN 'HOME_TEAM' THEN 'LOSS' WHEN 'DRAW' THEN 'DRAW' END,
       CASE winner WHEN 'AWAY_TEAM' THEN 3 WHEN 'DRAW' THEN 1 ELSE 0 END
FROM stg WHERE is_finished"""

TEAM_MATCH_RESULTS_SQL = f"""
SELECT match_id, competition_code, match_date, stage, group_name, matchday, team_id, team_name,
       opponent_id, opponent_name, goals_scored, goals_conceded, home_away, result, points_earned
FROM ({TEAM_SIDES_SQL})"""

FCT_MATCHES_SQL = f"""
WITH stg AS ({STG_MATCHES_SQL})
SELECT m.match_id, m.competition_code, m.competition_name, m.season_id, m.match_date, m.stage,
       m.group_name, m.matchday, m.status, m.home_team_id, m.home_team_name,
       th.tla AS home_team_tla, th.crest_url AS home_team_crest, m.away_team_id, m.away_team_name,
       ta.tla AS away_team_tla, ta.crest_url AS away_team_crest, m.home_score, m.away_score,
       m.total_goals, m.winner, m.winner_name, m.is_finished, m.extracted_at
FROM stg m
LEFT JOIN team_records th ON m.home_team_id = th.id
LEFT JOIN team_records ta ON m.away_team_id = ta.id"""


def rounded_mean_sql(total: str, count: str) -> str:
    """Exact mean rounded half away from zero to two places (integer arithmetic)."""
    return (f"CAST(CAST(sign({total}) * ((200 * abs({total}) + {count}) // (2 * {count})) AS DECIMAL(38,0))"
            f" / 100 AS DECIMAL(12,2))")


SUMMARY_SELECT_SQL = f"""
       count(*) AS matches_played,
       CAST(count(*) FILTER (WHERE result = 'WIN') AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE result = 'DRAW') AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE result = 'LOSS') AS BIGINT) AS losses,
       CAST(sum(points_earned) AS BIGINT) AS total_points,
       CAST(sum(goals_scored) AS BIGINT) AS goals_scored,
       CAST(sum(goals_conceded) AS BIGINT) AS goals_conceded,
       CAST(sum(goals_scored) - sum(goals_conceded) AS BIGINT) AS goal_difference,
       {rounded_mean_sql('sum(goals_scored)', 'count(*)')} AS avg_goals_scored,
       {rounded_mean_sql('sum(goals_conceded)', 'count(*)')} AS avg_goals_conceded,
       max(match_date) AS last_match_date"""

TOURNAMENT_SUMMARY_SQL = f"""
WITH r AS ({TEAM_MATCH_RESULTS_SQL}),
a AS (SELECT team_id, team_name, {SUMMARY_SELECT_SQL}
      FROM r WHERE competition_code = 'WC' GROUP BY team_id, team_name)
SELECT a.*, t.tla, t.crest_url FROM a LEFT JOIN team_records t ON a.team_id = t.id
ORDER BY total_points DESC, goal_difference DESC, team_id, team_name"""

COMPETITION_SUMMARY_SQL = f"""
WITH r AS ({TEAM_MATCH_RESULTS_SQL}),
a AS (SELECT competition_code, team_id, team_name, {SUMMARY_SELECT_SQL}
      FROM r GROUP BY competition_code, team_id, team_name)
SELECT a.*, t.tla, t.crest_url,
       CAST(rank() OVER (PARTITION BY a.competition_code
                         ORDER BY a.total_points DESC, a.goal_difference DESC) AS INTEGER) AS rank
FROM a LEFT JOIN team_records t ON a.team_id = t.id"""

#: What each published name returns, over the raw tables by their storage names.
MODEL_SQL = {
    "stg_matches": STG_MATCHES_SQL,
    "stg_teams": STG_TEAMS_SQL,
    "stg_standings": STG_STANDINGS_SQL,
    "stg_scorers": STG_SCORERS_SQL,
    "int_team_match_results": TEAM_MATCH_RESULTS_SQL,
    "fct_matches": FCT_MATCHES_SQL,
    "mart_world_cup_summary": TOURNAMENT_SUMMARY_SQL,
}

PUBLISH_MODELS_SQL = f"""
SELECT 'stg_matches' AS model_name, count(*) AS row_count FROM match_records
UNION ALL SELECT 'stg_teams', count(*) FROM team_records
UNION ALL SELECT 'stg_standings', count(*) FROM standing_records
UNION ALL SELECT 'stg_scorers', count(*) FROM scorer_records
UNION ALL SELECT 'int_team_match_results', count(*) FROM ({TEAM_MATCH_RESULTS_SQL})
UNION ALL SELECT 'fct_matches', count(*) FROM match_records
UNION ALL SELECT 'mart_world_cup_summary', count(*) FROM ({TOURNAMENT_SUMMARY_SQL})"""
