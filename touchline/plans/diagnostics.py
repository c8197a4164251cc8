"""Data issue finders over the raw tables.

Each returns one row per offending record (or per offending key), so a team
can inspect, count or alert on them. All are filters, projections and
map-side-combined aggregations; none needs more than one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.functions import variant as vj
from touchline.operators.documents import spread
from touchline.sources import tables

NOT_PLAYED_STATUSES = ["SCHEDULED", "TIMED", "IN_PLAY", "PAUSED", "LIVE"]


def _team_mentions(matches: DataFrame) -> DataFrame:
    """One row per (match row, distinct non-NULL team id named on either side)."""
    return (matches.select("id", "competition_code",
                           F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"))
            .where(F.col("team_id").isNotNull()))


def team_lookup_misses(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Team ids named by matches that the team table lacks."""
    known = teams.select(F.col("id").alias("team_id"))
    missing = _team_mentions(matches).join(known, "team_id", "left_anti")
    return missing.groupBy("team_id").agg(F.count(F.lit(1)).alias("match_rows"),
                                          F.count_distinct("competition_code").alias("competitions"))


def team_name_conflicts(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Team ids that match rows name in more than one way."""
    sides = matches.select(F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team_name").alias("name")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team_name").alias("name")))))
    names = (sides.where(F.col("team_id").isNotNull() & F.col("name").isNotNull())
             .groupBy("team_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
             .where(F.size("names") > 1))
    lookup = teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_table_name"))
    return names.join(lookup, "team_id", "left").select(
        "team_id", F.size("names").cast("int").alias("name_count"), "names", "team_table_name")


def stale_fixtures(matches: DataFrame, as_of: str | dt.datetime = "2026-12-31 07:00:00") -> DataFrame:
    """Matches whose kickoff is at least three hours past but still show as unplayed or in play."""
    cutoff = F.lit(str(as_of)).cast("timestamp_ntz")
    stale = matches.where(F.col("status").isin(*NOT_PLAYED_STATUSES)
                          & (F.col("utc_date") <= cutoff - F.expr("INTERVAL 3 HOURS")))
    return stale.select("id", "competition_code", "status", "utc_date",
                        F.timestamp_diff("HOUR", F.col("utc_date"), cutoff).cast("long").alias("hours_overdue"))


def standings_consistency(standings: DataFrame) -> DataFrame:
    """Standings entries whose own figures contradict each other."""
    rules = [
        ("played", F.col("won") + F.col("draw") + F.col("lost"), F.col("played_games")),
        ("goal_difference", F.col("goals_for") - F.col("goals_against"), F.col("goal_difference")),
        ("points", F.col("won") * 3 + F.col("draw"), F.col("points")),
    ]
    checks = F.array(*[F.struct(F.lit(name).alias("rule"), expected.cast("int").alias("expected"),
                                actual.cast("int").alias("actual")) for name, expected, actual in rules])
    exploded = standings.select("id", "competition_code", "season_id", "team_id", F.inline(checks))
    return (exploded.where(F.col("expected").isNotNull() & F.col("actual").isNotNull()
                           & (F.col("expected") != F.col("actual")))
            .select("id", "rule", "competition_code", "season_id", "team_id", "expected", "actual"))


def _repeated_entries(df: DataFrame, table_name: str) -> DataFrame:
    keys = [c for c in df.columns if c not in ("id", "extracted_at")]
    return (df.groupBy(*keys).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(table_name).alias("table_name"), "first_id", "copies", "competition_code", "season_id"))


def duplicate_slice_entries(standings: DataFrame, scorers: DataFrame) -> DataFrame:
    """Standings and scorer entries present more than once apart from id and load time."""
    return _repeated_entries(standings, "standing_records").unionByName(_repeated_entries(scorers, "scorer_records"))


def season_date_violations(matches: DataFrame) -> DataFrame:
    """Matches whose kickoff date lies outside their season's dates, all three of which must be known."""
    day = F.to_date("utc_date")
    before = day < F.col("season_start_date")
    after = day > F.col("season_end_date")
    known = day.isNotNull() & F.col("season_start_date").isNotNull() & F.col("season_end_date").isNotNull()
    return (matches.where(known & (before | after)).select(
        "id", "competition_code", "season_id",
        F.when(before, "before").otherwise("after").alias("side"),
        F.when(before, F.datediff(F.col("season_start_date"), day))
        .otherwise(F.datediff(day, F.col("season_end_date"))).cast("int").alias("days_outside")))


def score_winner_mismatch(matches: DataFrame) -> DataFrame:
    """Finished matches whose winner is missing or disagrees with the score."""
    h, a, w = F.col("home_score"), F.col("away_score"), F.col("winner")
    agrees = (((w == fb.HOME_TEAM) & (h > a)) | ((w == fb.AWAY_TEAM) & (h < a)) | ((w == fb.DRAW) & (h == a)))
    issue = (F.when(h.isNull() | a.isNull(), "missing_score").when(w.isNull(), "missing_winner")
             .when(~agrees, "winner_mismatch"))
    return (matches.where(F.col("status") == "FINISHED")
            .select("id", "competition_code", "home_score", "away_score", "winner", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def _text(c: Column) -> Column:
    return c.cast("string")


def payload_consistency(matches: DataFrame) -> DataFrame:
    """Raw matches whose typed columns differ from the payload they were loaded from.

    Each payload is parsed once (behind a one-element generator, so the parse
    is not repeated per compared field) after spreading the rows over all
    cores, since parsing dominates the cost.
    """
    parsed = spread(matches).select("*", F.explode_outer(F.array(vj.parse_object(F.col("raw_payload")))).alias("_doc"))
    doc = F.col("_doc")
    fmt = "yyyy-MM-dd HH:mm:ss"
    payload_kick = vj.timestamp_at(doc, "$.utcDate")
    pairs = [
        ("utc_date", F.date_format("utc_date", fmt), F.date_format(payload_kick, fmt), F.col("utc_date"), payload_kick),
        ("status", F.col("status"), vj.text_at(doc, "$.status"), None, None),
        ("home_team_id", _text(F.col("home_team_id")), _text(vj.integer_at(doc, "$.homeTeam.id", "long")), None, None),
        ("away_team_id", _text(F.col("away_team_id")), _text(vj.integer_at(doc, "$.awayTeam.id", "long")), None, None),
        ("home_score", _text(F.col("home_score")), _text(vj.integer_at(doc, "$.score.fullTime.home", "int")), None, None),
        ("away_score", _text(F.col("away_score")), _text(vj.integer_at(doc, "$.score.fullTime.away", "int")), None, None),
        ("winner", F.col("winner"), vj.text_at(doc, "$.score.winner"), None, None),
    ]
    items = []
    for name, col_text, payload_text, col_typed, payload_typed in pairs:
        left = col_typed if col_typed is not None else col_text
        right = payload_typed if payload_typed is not None else payload_text
        items.append(F.struct(F.lit(name).alias("column_name"), col_text.alias("column_value"),
                              payload_text.alias("payload_value"), (~left.eqNullSafe(right)).alias("differs")))
    bad_doc = F.struct(F.lit("raw_payload").alias("column_name"), F.lit(None).cast("string").alias("column_value"),
                       F.lit(None).cast("string").alias("payload_value"), F.lit(True).alias("differs"))
    checks = F.when(doc.isNull(), F.array(bad_doc)).otherwise(F.array(*items))
    return (parsed.select("id", F.inline(checks)).where("differs")
            .select("id", "column_name", "column_value", "payload_value"))


def run_team_lookup_misses(spark: SparkSession, root: str) -> DataFrame:
    return team_lookup_misses(tables.matches(spark, root), tables.teams(spark, root))


def run_team_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return team_name_conflicts(tables.matches(spark, root), tables.teams(spark, root))


def run_stale_fixtures(spark: SparkSession, root: str, as_of: str = "2026-12-31 07:00:00") -> DataFrame:
    return stale_fixtures(tables.matches(spark, root), as_of)


def run_standings_consistency(spark: SparkSession, root: str) -> DataFrame:
    return standings_consistency(tables.standings(spark, root))


def run_duplicate_slice_entries(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_slice_entries(tables.standings(spark, root), tables.scorers(spark, root))


def run_season_date_violations(spark: SparkSession, root: str) -> DataFrame:
    return season_date_violations(tables.matches(spark, root))


def run_score_winner_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return score_winner_mismatch(tables.matches(spark, root))


def run_payload_consistency(spark: SparkSession, root: str) -> DataFrame:
    return payload_consistency(tables.matches(spark, root))


# Reference SQL (DuckDB dialect) over the raw tables registered under their storage names.

TEAM_LOOKUP_MISSES_SQL = """
WITH s AS (SELECT DISTINCT id, competition_code, team_id FROM (
             SELECT id, competition_code, home_team_id AS team_id FROM match_records
             UNION ALL SELECT id, competition_code, away_team_id FROM match_records)
           WHERE team_id IS NOT NULL)
SELECT team_id, count(*) AS match_rows, count(DISTINCT competition_code) AS competitions
FROM s WHERE team_id NOT IN (SELECT id FROM team_records) GROUP BY team_id"""

TEAM_NAME_CONFLICTS_SQL = """
WITH s AS (SELECT home_team_id AS team_id, home_team_name AS name FROM match_records
           UNION ALL SELECT away_team_id, away_team_name FROM match_records),
n AS (SELECT team_id, list_sort(list(DISTINCT name)) AS names FROM s
      WHERE team_id IS NOT NULL AND name IS NOT NULL GROUP BY team_id HAVING count(DISTINCT name) > 1)
SELECT n.team_id, CAST(len(n.names) AS INTEGER) AS name_count, n.names, t.name AS team_table_name
FROM n LEFT JOIN team_records t ON n.team_id = t.id"""

STALE_FIXTURES_SQL = """
SELECT id, competition_code, status, utc_date,
       CAST(floor((epoch_us(TIMESTAMP '2026-12-31 07:00:00') - epoch_us(utc_date)) / 3600000000) AS BIGINT)
           AS hours_overdue
FROM match_records
WHERE status IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'LIVE')
  AND utc_date <= TIMESTAMP '2026-12-31 07:00:00' - INTERVAL 3 HOUR"""

STANDINGS_CONSISTENCY_SQL = """
SELECT * FROM (
  SELECT id, 'played' AS rule, competition_code, season_id, team_id,
         CAST(won + draw + lost AS INTEGER) AS expected, played_games AS actual FROM standing_records
  UNION ALL
  SELECT id, 'goal_difference', competition_code, season_id, team_id,
         CAST(goals_for - goals_against AS INTEGER), goal_difference FROM standing_records
  UNION ALL
  SELECT id, 'points', competition_code, season_id, team_id, CAST(3 * won + draw AS INTEGER), points
  FROM standing_records)
WHERE expected IS NOT NULL AND actual IS NOT NULL AND expected <> actual"""

DUPLICATE_SLICE_ENTRIES_SQL = """
SELECT 'standing_records' AS table_name, min(id) AS first_id, count(*) AS copies, competition_code, season_id
FROM standing_records
GROUP BY competition_code, season_id, stage, group_name, position, team_id, team_name, played_games, won, draw,
         lost, points, goals_for, goals_against, goal_difference, raw_payload
HAVING count(*) > 1
UNION ALL
SELECT 'scorer_records', min(id), count(*), competition_code, season_id
FROM scorer_records
GROUP BY competition_code, season_id, player_id, player_name, player_nationality, team_id, team_name, goals,
         assists, penalties, raw_payload
HAVING count(*) > 1"""

SEASON_DATE_VIOLATIONS_SQL = """
SELECT id, competition_code, season_id,
       CASE WHEN CAST(utc_date AS DATE) < season_start_date THEN 'before' ELSE 'after' END AS side,
       CAST(CASE WHEN CAST(utc_date AS DATE) < season_start_date
                 THEN date_diff('day', CAST(utc_date AS DATE), season_start_date)
                 ELSE date_diff('day', season_end_date, CAST(utc_date AS DATE)) END AS INTEGER) AS days_outside
FROM match_records
WHERE utc_date IS NOT NULL AND season_start_date IS NOT NULL AND season_end_date IS NOT NULL
  AND CAST(utc_date AS DATE) NOT BETWEEN season_start_date AND season_end_date"""

SCORE_WINNER_MISMATCH_SQL = """
SELECT * FROM (
  SELECT id, competition_code, home_score, away_score, winner,
         CASE WHEN home_score IS NULL OR away_score IS NULL THEN 'missing_score'
              WHEN winner IS NULL THEN 'missing_winner'
              WHEN NOT ((winner = 'HOME_TEAM' AND home_score > away_score)
                     OR (winner = 'AWAY_TEAM' AND home_score < away_score)
                     OR (winner = 'DRAW' AND home_score = away_score)) THEN 'winner_mismatch' END AS issue
  FROM match_records WHERE status = 'FINISHED')
WHERE issue IS NOT NULL"""
