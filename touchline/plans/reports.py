"""Competition reports over finished matches: tables, form, records and summaries.

All of them start from the staging model and the two-perspective team rows, so
they agree with the marts about what a result and a point are. Windows are
partitioned by team or table, never by competition alone, so no single task
sees a whole competition's raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.plans import models as m
from touchline.sources import tables

STAGE_ORDER = ["GROUP_STAGE", "LAST_32", "LAST_16", "QUARTER_FINALS", "SEMI_FINALS",
               "THIRD_PLACE", "FINAL"]


def _results_with_season(matches: DataFrame) -> DataFrame:
    return m.team_sides(m.stg_matches(matches), extra=["season_id"])


def league_tables(matches: DataFrame) -> DataFrame:
    """Tables per competition, season, stage and group, positioned without ties."""
    rows = _results_with_season(matches).where(F.col("team_id").isNotNull())
    keys = ["competition_code", "season_id", "stage", "group_name"]
    agg = (rows.groupBy(*keys, "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        fb.count_where(F.col("result") == fb.WIN).alias("won"),
        fb.count_where(F.col("result") == fb.DRAW).alias("draw"),
        fb.count_where(F.col("result") == fb.LOSS).alias("lost"),
        F.sum("goals_scored").cast("long").alias("goals_for"),
        F.sum("goals_conceded").cast("long").alias("goals_against"),
        F.sum("points_earned").cast("long").alias("points"))
        .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")))
    order = Window.partitionBy(*keys).orderBy(F.desc("points"), F.desc("goal_difference"),
                                              F.desc("goals_for"), F.asc("team_id"))
    return agg.select(*keys, "team_id", "played", "won", "draw", "lost", "goals_for", "goals_against",
                      "goal_difference", "points", F.row_number().over(order).alias("position"))


def standings_reconciliation(standings: DataFrame, matches: DataFrame) -> DataFrame:
    """Delivered standings against tables computed from results, per table entry."""
    keys = ["competition_code", "season_id", "stage", "group_name", "team_id"]
    delivered = (standings.where(F.col("season_id").isNotNull() & F.col("team_id").isNotNull())
                 .groupBy(*keys)
                 .agg(F.max_by(F.struct("played_games", "points"), "id").alias("d"))
                 .select(*[F.col(k).alias(f"d_{k}") for k in keys], F.lit(True).alias("_has_d"),
                         F.col("d.played_games").cast("long").alias("delivered_played"),
                         F.col("d.points").cast("long").alias("delivered_points")))
    computed = (league_tables(matches).where(F.col("season_id").isNotNull())
                .select(*[F.col(k).alias(f"c_{k}") for k in keys], F.lit(True).alias("_has_c"),
                        F.col("played").alias("computed_played"), F.col("points").alias("computed_points")))
    null_safe = {"stage", "group_name"}
    cond = [F.col(f"d_{k}").eqNullSafe(F.col(f"c_{k}")) if k in null_safe else F.col(f"d_{k}") == F.col(f"c_{k}")
            for k in keys]
    joined = delivered.join(computed, cond, "full_outer")
    has_d = F.col("_has_d").isNotNull()
    has_c = F.col("_has_c").isNotNull()
    same = (F.col("delivered_played").eqNullSafe(F.col("computed_played"))
            & F.col("delivered_points").eqNullSafe(F.col("computed_points")))
    status = (F.when(has_d & has_c & same, "match").when(has_d & has_c, "differs")
              .when(has_d, "only_delivered").otherwise("only_computed"))
    return joined.select(*[F.when(has_d, F.col(f"d_{k}")).otherwise(F.col(f"c_{k}")).alias(k) for k in keys],
                         "delivered_played", "computed_played", "delivered_points", "computed_points",
                         status.alias("status"))


def latest_scorer_entries(scorers: DataFrame) -> DataFrame:
    """One scorer entry per (competition, season, player): the one with the largest id."""
    keys = ["competition_code", "season_id", "player_id"]
    cols = ["player_name", "team_id", "team_name", "goals", "assists", "penalties"]
    return (scorers.withColumn("goals", fb.zero_fill("goals")).withColumn("assists", fb.zero_fill("assists"))
            .groupBy(*keys).agg(F.max_by(F.struct(*cols), "id").alias("e"))
            .select(*keys, *[F.col(f"e.{c}").alias(c) for c in cols]))


def scorer_leaderboard(scorers: DataFrame, top: int = 10) -> DataFrame:
    """Top scorers per competition season, ties at the cut included."""
    entries = latest_scorer_entries(scorers)
    order = Window.partitionBy("competition_code", "season_id").orderBy(F.desc("goals"), F.desc("assists"))
    return (entries.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= top)
            .select("competition_code", "season_id", "player_id", "player_name", "team_id", "team_name",
                    "goals", "assists", "penalties", "rank"))


def _letter(result: Column) -> Column:
    return (F.when(result == fb.WIN, "W").when(result == fb.DRAW, "D")
            .when(result == fb.LOSS, "L").otherwise("-"))


def team_form(matches: DataFrame, last: int = 5) -> DataFrame:
    """Each team's last results, newest first, with the points they gave.

    ``row_number() <= n`` lets Spark limit each team's rows before the shuffle
    (a partial window group limit), so a team with a long history ships only
    its newest rows.
    """
    rows = m.team_match_results(m.stg_matches(matches)).where(F.col("team_id").isNotNull())
    order = Window.partitionBy("team_id").orderBy(F.desc_nulls_last("match_date"), F.desc("match_id"))
    recent = rows.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= last)
    return (recent.groupBy("team_id").agg(
        F.max("match_date").alias("last_match_date"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rn", _letter(F.col("result")).alias("l")))),
                                 lambda s: s["l"]), "").alias("form"),
        F.sum("points_earned").cast("int").alias("points_last5")))


def _decided_pairs(matches: DataFrame) -> DataFrame:
    stg = m.stg_matches(matches)
    return stg.where(F.col("is_finished") & F.col("home_team_id").isNotNull()
                     & F.col("away_team_id").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")))


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, smaller id first."""
    stg = _decided_pairs(matches)
    a_home = F.col("home_team_id") < F.col("away_team_id")
    w = F.col("winner")
    a_won = (a_home & (w == fb.HOME_TEAM)) | (~a_home & (w == fb.AWAY_TEAM))
    b_won = (a_home & (w == fb.AWAY_TEAM)) | (~a_home & (w == fb.HOME_TEAM))
    return (stg.select(F.least("home_team_id", "away_team_id").alias("team_a"),
                       F.greatest("home_team_id", "away_team_id").alias("team_b"),
                       a_won.alias("a_won"), b_won.alias("b_won"), (w == fb.DRAW).alias("drawn"),
                       F.when(a_home, F.col("home_score")).otherwise(F.col("away_score")).alias("a_goals"),
                       F.when(a_home, F.col("away_score")).otherwise(F.col("home_score")).alias("b_goals"))
            .groupBy("team_a", "team_b").agg(
                F.count(F.lit(1)).alias("matches"), fb.count_where(F.col("a_won")).alias("team_a_wins"),
                fb.count_where(F.col("drawn")).alias("draws"), fb.count_where(F.col("b_won")).alias("team_b_wins"),
                F.sum("a_goals").cast("long").alias("team_a_goals"),
                F.sum("b_goals").cast("long").alias("team_b_goals")))


def home_advantage(matches: DataFrame) -> DataFrame:
    """Home win, draw and away win counts and rates per competition season."""
    stg = m.stg_matches(matches).where(F.col("is_finished"))
    w = F.col("winner")
    return (stg.groupBy("competition_code", "season_id").agg(
        F.count(F.lit(1)).alias("finished"), fb.count_where(w == fb.HOME_TEAM).alias("home_wins"),
        fb.count_where(w == fb.DRAW).alias("draws"), fb.count_where(w == fb.AWAY_TEAM).alias("away_wins"),
        F.avg(F.col("home_score").cast("double")).alias("avg_home_goals"),
        F.avg(F.col("away_score").cast("double")).alias("avg_away_goals"))
        .select("competition_code", "season_id", "finished", "home_wins", "draws", "away_wins",
                (F.col("home_wins") / F.col("finished")).alias("home_win_rate"),
                "avg_home_goals", "avg_away_goals"))


def scoreline_distribution(matches: DataFrame) -> DataFrame:
    """Count and share of each final scoreline per competition."""
    stg = m.stg_matches(matches).where(F.col("is_finished"))
    counts = stg.groupBy("competition_code", "home_score", "away_score").agg(F.count(F.lit(1)).alias("matches"))
    total = F.sum("matches").over(Window.partitionBy("competition_code"))
    return counts.select("competition_code", "home_score", "away_score", "matches",
                         (F.col("matches") / total).alias("share"))


def rest_days(matches: DataFrame) -> DataFrame:
    """Calendar days each team rested before every finished match."""
    rows = m.team_match_results(m.stg_matches(matches)).where(F.col("team_id").isNotNull())
    order = Window.partitionBy("team_id").orderBy(F.asc_nulls_last("match_date"), "match_id")
    prev_id = F.lag("match_id").over(order)
    prev_date = F.lag("match_date").over(order)
    return rows.select("team_id", "match_id", "match_date", prev_id.alias("previous_match_id"),
                       F.datediff(F.to_date("match_date"), F.to_date(prev_date)).alias("rest_days"))


def unbeaten_runs(matches: DataFrame) -> DataFrame:
    """Longest and current unbeaten runs per team (gaps and islands over its matches).

    Each team's rows get an ordinal in kickoff order (unknown kickoffs last);
    a running count of losses and unknown results numbers the islands, and the
    unbeaten rows of one island form a run.
    """
    rows = m.team_match_results(m.stg_matches(matches)).where(F.col("team_id").isNotNull())
    unbeaten = F.coalesce(F.col("result").isin(fb.WIN, fb.DRAW), F.lit(False))
    order = Window.partitionBy("team_id").orderBy(F.asc_nulls_last("match_date"), "match_id")
    marked = rows.select("team_id", "match_date", unbeaten.alias("ok"),
                         F.row_number().over(order).alias("seq"),
                         F.sum(F.when(unbeaten, 0).otherwise(1)).over(order).alias("island"))
    runs = (marked.where("ok").groupBy("team_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("seq").alias("first_seq"),
        F.min_by("match_date", "seq").alias("run_start"), F.max_by("match_date", "seq").alias("run_end")))
    pick = Window.partitionBy("team_id").orderBy(F.desc("length"), F.asc("first_seq"))
    best = (runs.withColumn("rn", F.row_number().over(pick)).where(F.col("rn") == 1)
            .select("team_id", F.col("length").alias("longest"), "run_start", "run_end"))
    last = (marked.groupBy("team_id").agg(F.max_by(F.struct("ok", "island"), "seq").alias("newest"))
            .select("team_id", F.col("newest.ok").alias("newest_ok"), F.col("newest.island").alias("island")))
    current = runs.select("team_id", "island", F.col("length").alias("current_len"))
    out = last.join(best, "team_id", "left").join(current, ["team_id", "island"], "left")
    return out.select(
        "team_id", F.coalesce(F.col("longest"), F.lit(0)).cast("int").alias("longest_unbeaten"),
        "run_start", "run_end",
        F.when(F.col("newest_ok"), F.col("current_len")).otherwise(0).cast("int").alias("current_unbeaten"))


def cumulative_points(matches: DataFrame) -> DataFrame:
    """Running points, goal difference and games after each match of a competition season."""
    rows = _results_with_season(matches).where(F.col("team_id").isNotNull())
    order = (Window.partitionBy("competition_code", "season_id", "team_id")
             .orderBy(F.asc_nulls_last("match_date"), "match_id"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "competition_code", "season_id", "team_id", "match_id", "match_date",
        F.row_number().over(order).cast("int").alias("matches_after"),
        F.sum("points_earned").over(running).cast("int").alias("points_after"),
        F.sum(F.col("goals_scored") - F.col("goals_conceded")).over(running).cast("int")
        .alias("goal_difference_after"))


def biggest_wins(matches: DataFrame, top: int = 20) -> DataFrame:
    """The finished matches with the largest winning margin (a top-k, limited on purpose)."""
    stg = m.stg_matches(matches).where(F.col("is_finished"))
    ranked = (stg.select("match_id", "competition_code", "match_date", "home_team_name", "away_team_name",
                         "home_score", "away_score", "total_goals",
                         F.abs(F.col("home_score") - F.col("away_score")).alias("margin"))
              .orderBy(F.desc("margin"), F.desc("total_goals"), F.asc("match_id")).limit(top))
    order = Window.orderBy(F.desc("margin"), F.desc("total_goals"), F.asc("match_id"))
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "match_id", "competition_code",
                         "match_date", "home_team_name", "away_team_name", "home_score", "away_score",
                         F.col("margin").cast("int").alias("margin"))


def scorer_team_share(scorers: DataFrame, matches: DataFrame) -> DataFrame:
    """Each listed scorer's goals as a share of the team's goals in that competition season."""
    entries = latest_scorer_entries(scorers).where(F.col("season_id").isNotNull() & F.col("team_id").isNotNull())
    team_goals = (_results_with_season(matches).where(F.col("team_id").isNotNull())
                  .groupBy("competition_code", "season_id", "team_id")
                  .agg(F.sum("goals_scored").cast("long").alias("team_goals")))
    joined = entries.join(team_goals, ["competition_code", "season_id", "team_id"], "left")
    tg = F.coalesce(F.col("team_goals"), F.lit(0).cast("long"))
    return joined.select("competition_code", "season_id", "player_id", "team_id", "goals",
                         tg.alias("team_goals"),
                         F.when(tg != 0, F.col("goals").cast("double") / tg).alias("share"))


def _stage_key(stage: Column) -> Column:
    """Orderable key: NULL lowest, unknown stages next (by text), then the known order."""
    known = F.array_position(F.array(*[F.lit(s) for s in STAGE_ORDER]), stage)
    level = F.when(stage.isNull(), 0).when(known == 0, 1).otherwise(known + 1)
    return F.struct(level.alias("level"), F.when(known == 0, stage).otherwise(F.lit("")).alias("text"))


def knockout_reach(matches: DataFrame, competition: str = "WC") -> DataFrame:
    """Furthest stage each team reached in every edition of a cup competition."""
    stg = m.stg_matches(matches).where(F.col("competition_code") == competition)
    sides = (stg.select("match_id", "season_id", "stage",
                        F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"))
             .where(F.col("team_id").isNotNull()))
    return (sides.groupBy("season_id", "team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.max_by("stage", _stage_key(F.col("stage"))).alias("furthest_stage")))


def season_summary(matches: DataFrame) -> DataFrame:
    """Fixtures, finished matches, goals and span per competition season.

    Both sides of a match are grouped by team first, so teams are counted without
    holding their ids in memory; the home side alone carries the match's figures.
    """
    season = ["competition_code", "season_id"]
    sides = m.stg_matches(matches).select(
        *season, "match_date", "is_finished", "total_goals", F.posexplode(F.array("home_team_id", "away_team_id")))
    home, finished = F.col("pos") == 0, (F.col("pos") == 0) & F.col("is_finished")
    by_team = sides.groupBy(*season, "col").agg(
        F.count_if(home).alias("matches"), F.count_if(finished).alias("finished"),
        F.sum(F.when(finished, F.col("total_goals")).otherwise(0)).alias("goals"),
        F.min("match_date").alias("first_kickoff"), F.max("match_date").alias("last_kickoff"))
    agg = by_team.groupBy(*season).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("matches", "finished", "goals")],
        F.min("first_kickoff").alias("first_kickoff"), F.max("last_kickoff").alias("last_kickoff"),
        F.count("col").alias("teams"))
    return agg.select("competition_code", "season_id", "matches", "finished", "goals",
                      fb.rounded_ratio(F.col("goals"), F.col("finished")).alias("avg_goals"),
                      "first_kickoff", "last_kickoff", "teams")


def fixtures_calendar(matches: DataFrame) -> DataFrame:
    """Matches per calendar day, competition and status."""
    return (matches.groupBy(F.to_date("utc_date").alias("match_day"), "competition_code", "status")
            .agg(F.count(F.lit(1)).alias("matches")))


def team_season_summary(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team and competition season: played, results, points and goals."""
    rows = _results_with_season(matches)
    agg = (rows.groupBy("competition_code", "season_id", "team_id", "team_name").agg(*m.summary_aggregates())
           .withColumn("goal_difference", F.col("goals_scored") - F.col("goals_conceded"))
           .withColumn("avg_goals_scored", fb.rounded_ratio(F.col("goals_scored"), F.col("matches_played"))))
    lookup = teams.select(F.col("id").alias("_lookup_id"), "tla")
    joined = agg.join(lookup, agg.team_id == lookup._lookup_id, "left")
    return joined.select("competition_code", "season_id", "team_id", "team_name", "matches_played", "wins",
                         "draws", "losses", "total_points", "goals_scored", "goals_conceded", "goal_difference",
                         "avg_goals_scored", "last_match_date", "tla")


def fixture_congestion(matches: DataFrame, days: int = 7) -> DataFrame:
    """Matches each team played in the ``days`` days up to and including each finished match.

    A measure of fixture load for rotation and injury analysis. Rows with an
    unknown team or kickoff are left out. The window is partitioned by team and
    framed by kickoff time, so each task sees one team's calendar.
    """
    rows = (m.team_match_results(m.stg_matches(matches))
            .where(F.col("team_id").isNotNull() & F.col("match_date").isNotNull())
            .withColumn("_t", fb.wall_clock_seconds("match_date")))
    window = Window.partitionBy("team_id").orderBy("_t").rangeBetween(-days * 86400, 0)
    return rows.select("team_id", "match_id", "match_date",
                       F.count(F.lit(1)).over(window).cast("int").alias("matches_in_window"),
                       (F.sum("goals_scored").over(window)).cast("int").alias("goals_in_window"))


def run_fixture_congestion(spark: SparkSession, root: str) -> DataFrame:
    return fixture_congestion(tables.matches(spark, root))


def run_league_tables(spark: SparkSession, root: str) -> DataFrame:
    return league_tables(tables.matches(spark, root))


def run_standings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return standings_reconciliation(tables.standings(spark, root), tables.matches(spark, root))


def run_scorer_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return scorer_leaderboard(tables.scorers(spark, root))


def run_team_form(spark: SparkSession, root: str) -> DataFrame:
    return team_form(tables.matches(spark, root))


def run_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return head_to_head(tables.matches(spark, root))


def run_home_advantage(spark: SparkSession, root: str) -> DataFrame:
    return home_advantage(tables.matches(spark, root))


def run_scoreline_distribution(spark: SparkSession, root: str) -> DataFrame:
    return scoreline_distribution(tables.matches(spark, root))


def run_rest_days(spark: SparkSession, root: str) -> DataFrame:
    return rest_days(tables.matches(spark, root))


def run_unbeaten_runs(spark: SparkSession, root: str) -> DataFrame:
    return unbeaten_runs(tables.matches(spark, root))


def run_cumulative_points(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_points(tables.matches(spark, root))


def run_biggest_wins(spark: SparkSession, root: str) -> DataFrame:
    return biggest_wins(tables.matches(spark, root))


def run_scorer_team_share(spark: SparkSession, root: str) -> DataFrame:
    return scorer_team_share(tables.scorers(spark, root), tables.matches(spark, root))


def run_knockout_reach(spark: SparkSession, root: str, competition: str = "WC") -> DataFrame:
    return knockout_reach(tables.matches(spark, root), competition)


def run_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return season_summary(tables.matches(spark, root))


def run_fixtures_calendar(spark: SparkSession, root: str) -> DataFrame:
    return fixtures_calendar(tables.matches(spark, root))


def run_team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return team_season_summary(tables.matches(spark, root), tables.teams(spark, root))


# Reference SQL (DuckDB dialect) over the raw tables registered under their
# storage names; tests compare each report with its statement.

_SIDES = f"sides AS ({m.TEAM_SIDES_SQL})"
_STG = f"stg AS ({m.STG_MATCHES_SQL})"

LEAGUE_TABLES_SQL = f"""
WITH {_SIDES},
t AS (SELECT competition_code, season_id, stage, group_name, team_id, count(*) AS played,
             CAST(count(*) FILTER (WHERE result = 'WIN') AS BIGINT) AS won, CAST(count(*) FILTER (WHERE result = 'DRAW') AS BIGINT) AS draw,
             CAST(count(*) FILTER (WHERE result = 'LOSS') AS BIGINT) AS lost, CAST(sum(goals_scored) AS BIGINT) AS goals_for,
             CAST(sum(goals_conceded) AS BIGINT) AS goals_against,
             CAST(sum(goals_scored) - sum(goals_conceded) AS BIGINT) AS goal_difference,
             CAST(sum(points_earned) AS BIGINT) AS points
      FROM sides WHERE team_id IS NOT NULL
      GROUP BY competition_code, season_id, stage, group_name, team_id)
SELECT *, CAST(row_number() OVER (PARTITION BY competition_code, season_id, stage, group_name
               ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_id) AS INTEGER) AS position
FROM t"""

STANDINGS_RECONCILIATION_SQL = f"""
WITH lt AS ({LEAGUE_TABLES_SQL}),
d AS (SELECT competition_code, season_id, stage, group_name, team_id,
             arg_max_null(played_games, id) AS played, arg_max_null(points, id) AS points, true AS has_d
      FROM standing_records WHERE season_id IS NOT NULL AND team_id IS NOT NULL
      GROUP BY ALL),
c AS (SELECT *, true AS has_c FROM lt WHERE season_id IS NOT NULL)
SELECT coalesce(d.competition_code, c.competition_code) AS competition_code,
       coalesce(d.season_id, c.season_id) AS season_id,
       CASE WHEN d.has_d THEN d.stage ELSE c.stage END AS stage,
       CASE WHEN d.has_d THEN d.group_name ELSE c.group_name END AS group_name,
       CASE WHEN d.has_d THEN d.team_id ELSE c.team_id END AS team_id,
       CAST(d.played AS BIGINT) AS delivered_played, c.played AS computed_played,
       CAST(d.points AS BIGINT) AS delivered_points, c.points AS computed_points,
       CASE WHEN d.has_d AND c.has_c THEN
                 CASE WHEN d.played IS NOT DISTINCT FROM c.played AND d.points IS NOT DISTINCT FROM c.points
                      THEN 'match' ELSE 'differs' END
            WHEN d.has_d THEN 'only_delivered' ELSE 'only_computed' END AS status
FROM d FULL OUTER JOIN c
  ON d.competition_code = c.competition_code AND d.season_id = c.season_id
 AND d.stage IS NOT DISTINCT FROM c.stage AND d.group_name IS NOT DISTINCT FROM c.group_name
 AND d.team_id = c.team_id"""

_LATEST_SCORERS = """
latest AS (SELECT competition_code, season_id, player_id,
                  arg_max_null(player_name, id) AS player_name, arg_max_null(team_id, id) AS team_id,
                  arg_max_null(team_name, id) AS team_name, arg_max_null(coalesce(goals, 0), id) AS goals,
                  arg_max_null(coalesce(assists, 0), id) AS assists, arg_max_null(penalties, id) AS penalties
           FROM scorer_records GROUP BY competition_code, season_id, player_id)"""

SCORER_LEADERBOARD_SQL = f"""
WITH {_LATEST_SCORERS},
r AS (SELECT *, CAST(rank() OVER (PARTITION BY competition_code, season_id
                                  ORDER BY goals DESC, assists DESC) AS INTEGER) AS rank FROM latest)
SELECT competition_code, season_id, player_id, player_name, team_id, team_name, goals, assists,
       penalties, rank FROM r WHERE rank <= 10"""

TEAM_FORM_SQL = f"""
WITH {_SIDES},
r AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY match_date DESC NULLS LAST, match_id DESC) AS rn
      FROM sides WHERE team_id IS NOT NULL)
SELECT team_id, max(match_date) AS last_match_date,
       string_agg(CASE result WHEN 'WIN' THEN 'W' WHEN 'DRAW' THEN 'D' WHEN 'LOSS' THEN 'L' ELSE '-' END, ''
                  ORDER BY rn) AS form,
       CAST(sum(points_earned) AS INTEGER) AS points_last5
FROM r WHERE rn <= 5 GROUP BY team_id"""

HEAD_TO_HEAD_SQL = f"""
WITH {_STG},
p AS (SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
             home_team_id < away_team_id AS a_home, winner, home_score, away_score
      FROM stg WHERE is_finished AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
        AND home_team_id <> away_team_id)
SELECT team_a, team_b, count(*) AS matches,
       CAST(count(*) FILTER (WHERE (a_home AND winner = 'HOME_TEAM') OR (NOT a_home AND winner = 'AWAY_TEAM')) AS BIGINT) AS team_a_wins,
       CAST(count(*) FILTER (WHERE winner = 'DRAW') AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE (a_home AND winner = 'AWAY_TEAM') OR (NOT a_home AND winner = 'HOME_TEAM')) AS BIGINT) AS team_b_wins,
       CAST(sum(CASE WHEN a_home THEN home_score ELSE away_score END) AS BIGINT) AS team_a_goals,
       CAST(sum(CASE WHEN a_home THEN away_score ELSE home_score END) AS BIGINT) AS team_b_goals
FROM p GROUP BY team_a, team_b"""

HOME_ADVANTAGE_SQL = f"""
WITH {_STG}
SELECT competition_code, season_id, count(*) AS finished,
       CAST(count(*) FILTER (WHERE winner = 'HOME_TEAM') AS BIGINT) AS home_wins,
       CAST(count(*) FILTER (WHERE winner = 'DRAW') AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE winner = 'AWAY_TEAM') AS BIGINT) AS away_wins,
       count(*) FILTER (WHERE winner = 'HOME_TEAM') / count(*) AS home_win_rate,
       avg(CAST(home_score AS DOUBLE)) AS avg_home_goals, avg(CAST(away_score AS DOUBLE)) AS avg_away_goals
FROM stg WHERE is_finished GROUP BY competition_code, season_id"""

SCORELINE_DISTRIBUTION_SQL = f"""
WITH {_STG},
c AS (SELECT competition_code, home_score, away_score, count(*) AS matches
      FROM stg WHERE is_finished GROUP BY ALL)
SELECT *, matches / sum(matches) OVER (PARTITION BY competition_code) AS share FROM c"""

REST_DAYS_SQL = f"""
WITH {_SIDES}
SELECT team_id, match_id, match_date,
       lag(match_id) OVER w AS previous_match_id,
       CAST(date_diff('day', CAST(lag(match_date) OVER w AS DATE), CAST(match_date AS DATE)) AS INTEGER) AS rest_days
FROM sides WHERE team_id IS NOT NULL
WINDOW w AS (PARTITION BY team_id ORDER BY match_date ASC NULLS LAST, match_id)"""

UNBEATEN_RUNS_SQL = f"""
WITH {_SIDES},
r AS (SELECT team_id, match_date, coalesce(result IN ('WIN', 'DRAW'), false) AS ok,
             row_number() OVER w AS seq,
             sum(CASE WHEN coalesce(result IN ('WIN', 'DRAW'), false) THEN 0 ELSE 1 END) OVER w AS island
      FROM sides WHERE team_id IS NOT NULL
      WINDOW w AS (PARTITION BY team_id ORDER BY match_date ASC NULLS LAST, match_id)),
runs AS (SELECT team_id, island, count(*) AS len, min(seq) AS first_seq,
                arg_min_null(match_date, seq) AS run_start, arg_max_null(match_date, seq) AS run_end
         FROM r WHERE ok GROUP BY team_id, island),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY len DESC, first_seq) AS k
                        FROM runs) WHERE k = 1),
last AS (SELECT team_id, arg_max_null(ok, seq) AS ok, arg_max_null(island, seq) AS island FROM r GROUP BY team_id)
SELECT l.team_id, CAST(coalesce(b.len, 0) AS INTEGER) AS longest_unbeaten, b.run_start, b.run_end,
       CAST(CASE WHEN l.ok THEN c.len ELSE 0 END AS INTEGER) AS current_unbeaten
FROM last l LEFT JOIN best b ON l.team_id = b.team_id
LEFT JOIN runs c ON c.team_id = l.team_id AND c.island = l.island"""

CUMULATIVE_POINTS_SQL = f"""
WITH {_SIDES}
SELECT competition_code, season_id, team_id, match_id, match_date,
       CAST(row_number() OVER w AS INTEGER) AS matches_after,
       CAST(sum(points_earned) OVER w AS INTEGER) AS points_after,
       CAST(sum(goals_scored - goals_conceded) OVER w AS INTEGER) AS goal_difference_after
FROM sides WHERE team_id IS NOT NULL
WINDOW w AS (PARTITION BY competition_code, season_id, team_id ORDER BY match_date ASC NULLS LAST, match_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BIGGEST_WINS_SQL = f"""
WITH {_STG},
r AS (SELECT *, abs(home_score - away_score) AS margin,
             row_number() OVER (ORDER BY abs(home_score - away_score) DESC, total_goals DESC, match_id) AS rn
      FROM stg WHERE is_finished)
SELECT CAST(rn AS INTEGER) AS rank, match_id, competition_code, match_date, home_team_name, away_team_name,
       home_score, away_score, CAST(margin AS INTEGER) AS margin
FROM r WHERE rn <= 20"""

SCORER_TEAM_SHARE_SQL = f"""
WITH {_SIDES}, {_LATEST_SCORERS},
tg AS (SELECT competition_code, season_id, team_id, sum(goals_scored) AS g FROM sides
       WHERE team_id IS NOT NULL GROUP BY ALL)
SELECT l.competition_code, l.season_id, l.player_id, l.team_id, l.goals,
       CAST(coalesce(tg.g, 0) AS BIGINT) AS team_goals,
       CASE WHEN coalesce(tg.g, 0) <> 0 THEN CAST(l.goals AS DOUBLE) / tg.g END AS share
FROM latest l LEFT JOIN tg ON l.competition_code = tg.competition_code AND l.season_id = tg.season_id
 AND l.team_id = tg.team_id
WHERE l.season_id IS NOT NULL AND l.team_id IS NOT NULL"""

KNOCKOUT_REACH_SQL = f"""
WITH {_STG},
s AS (SELECT match_id, season_id, stage, home_team_id AS team_id FROM stg WHERE competition_code = 'WC'
      UNION
      SELECT match_id, season_id, stage, away_team_id FROM stg WHERE competition_code = 'WC'),
k AS (SELECT *, list_position(['GROUP_STAGE', 'LAST_32', 'LAST_16', 'QUARTER_FINALS', 'SEMI_FINALS',
                               'THIRD_PLACE', 'FINAL'], stage) AS known FROM s WHERE team_id IS NOT NULL)
SELECT season_id, team_id, count(*) AS matches,
       arg_max_null(stage, (CASE WHEN stage IS NULL THEN 0 WHEN known IS NULL THEN 1 ELSE known + 1 END,
                       CASE WHEN known IS NULL THEN coalesce(stage, '') ELSE '' END)) AS furthest_stage
FROM k GROUP BY season_id, team_id"""

SEASON_SUMMARY_SQL = f"""
WITH {_STG},
t AS (SELECT competition_code, season_id, count(DISTINCT team_id) AS teams FROM (
        SELECT competition_code, season_id, home_team_id AS team_id FROM stg
        UNION ALL SELECT competition_code, season_id, away_team_id FROM stg) GROUP BY ALL),
a AS (SELECT competition_code, season_id, count(*) AS matches, CAST(count(*) FILTER (WHERE is_finished) AS BIGINT) AS finished,
             CAST(coalesce(sum(CASE WHEN is_finished THEN total_goals END), 0) AS BIGINT) AS goals,
             min(match_date) AS first_kickoff, max(match_date) AS last_kickoff
      FROM stg GROUP BY ALL)
SELECT a.competition_code, a.season_id, a.matches, a.finished, a.goals,
       CASE WHEN a.finished > 0 THEN {m.rounded_mean_sql('a.goals', 'a.finished')} END AS avg_goals,
       a.first_kickoff, a.last_kickoff, t.teams
FROM a JOIN t ON a.competition_code IS NOT DISTINCT FROM t.competition_code
 AND a.season_id IS NOT DISTINCT FROM t.season_id"""

FIXTURES_CALENDAR_SQL = """
SELECT CAST(utc_date AS DATE) AS match_day, competition_code, status, count(*) AS matches
FROM match_records GROUP BY ALL"""

TEAM_SEASON_SUMMARY_SQL = f"""
WITH {_SIDES},
a AS (SELECT competition_code, season_id, team_id, team_name, {m.SUMMARY_SELECT_SQL}
      FROM sides GROUP BY competition_code, season_id, team_id, team_name)
SELECT a.competition_code, a.season_id, a.team_id, a.team_name, a.matches_played, a.wins, a.draws, a.losses,
       a.total_points, a.goals_scored, a.goals_conceded, a.goal_difference, a.avg_goals_scored,
       a.last_match_date, t.tla
FROM a LEFT JOIN team_records t ON a.team_id = t.id"""

FIXTURE_CONGESTION_SQL = f"""
WITH {_SIDES}
SELECT team_id, match_id, match_date,
       CAST(count(*) OVER w AS INTEGER) AS matches_in_window,
       CAST(sum(goals_scored) OVER w AS INTEGER) AS goals_in_window
FROM sides WHERE team_id IS NOT NULL AND match_date IS NOT NULL
WINDOW w AS (PARTITION BY team_id ORDER BY match_date
             RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW)"""
