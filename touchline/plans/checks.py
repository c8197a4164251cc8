"""The 21 data tests of the seven models, and the reports built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import quality
from touchline.operators.quality import Check
from touchline.plans import models as m

UNIQUE_CHECKS = [
    Check("stg_matches", "match_id", "unique"),
    Check("stg_teams", "team_id", "unique"),
    Check("stg_standings", "standing_id", "unique"),
    Check("stg_scorers", "scorer_id", "unique"),
    Check("fct_matches", "match_id", "unique"),
    Check("mart_world_cup_summary", "team_id", "unique"),
]

NOT_NULL_CHECKS = [
    Check("stg_matches", "match_id", "not_null"),
    Check("stg_matches", "competition_code", "not_null"),
    Check("stg_teams", "team_id", "not_null"),
    Check("stg_teams", "team_name", "not_null"),
    Check("stg_standings", "standing_id", "not_null"),
    Check("stg_scorers", "scorer_id", "not_null"),
    Check("stg_scorers", "goals", "not_null"),
    Check("int_team_match_results", "team_id", "not_null"),
    Check("int_team_match_results", "result", "not_null"),
    Check("int_team_match_results", "points_earned", "not_null"),
    Check("fct_matches", "match_id", "not_null"),
    Check("mart_world_cup_summary", "team_id", "not_null"),
    Check("mart_world_cup_summary", "total_points", "not_null"),
]

ACCEPTED_VALUE_CHECKS = [
    Check("stg_matches", "status", "accepted_values", tuple(schemas.ACCEPTED_STATUSES)),
    Check("int_team_match_results", "result", "accepted_values", tuple(schemas.ACCEPTED_RESULTS)),
]

SUITE = UNIQUE_CHECKS + NOT_NULL_CHECKS + ACCEPTED_VALUE_CHECKS


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def check_unique(models: dict[str, DataFrame]) -> DataFrame:
    return _union([quality.duplicated_values(models[c.model], c.model, c.column) for c in UNIQUE_CHECKS])


def check_not_null(models: dict[str, DataFrame]) -> DataFrame:
    by_model: dict[str, list[str]] = {}
    for c in NOT_NULL_CHECKS:
        by_model.setdefault(c.model, []).append(c.column)
    return _union([quality.null_counts(models[name], name, cols) for name, cols in by_model.items()])


def check_accepted_values(models: dict[str, DataFrame]) -> DataFrame:
    return _union([quality.unexpected_values(models[c.model], c.model, c.column, list(c.values))
                   for c in ACCEPTED_VALUE_CHECKS])


def check_suite(models: dict[str, DataFrame]) -> DataFrame:
    return quality.check_failures(models, SUITE)


def run_check_unique(spark: SparkSession, root: str) -> DataFrame:
    return check_unique(m.models_at(spark, root))


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return check_not_null(m.models_at(spark, root))


def run_check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return check_accepted_values(m.models_at(spark, root))


def run_check_suite(spark: SparkSession, root: str) -> DataFrame:
    return check_suite(m.models_at(spark, root))


# Reference SQL (DuckDB dialect) for the three check reports and the suite.

_MODEL_CTES = (f"stg_matches AS ({m.STG_MATCHES_SQL}), stg_teams AS ({m.STG_TEAMS_SQL}), "
               f"stg_standings AS ({m.STG_STANDINGS_SQL}), stg_scorers AS ({m.STG_SCORERS_SQL}), "
               f"int_team_match_results AS ({m.TEAM_MATCH_RESULTS_SQL}), fct_matches AS ({m.FCT_MATCHES_SQL}), "
               f"mart_world_cup_summary AS ({m.TOURNAMENT_SUMMARY_SQL})")


def _dup_sql(c: Check) -> str:
    return (f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, CAST({c.column} AS VARCHAR) AS value, "
            f"count(*) AS occurrences FROM {c.model} WHERE {c.column} IS NOT NULL "
            f"GROUP BY {c.column} HAVING count(*) > 1")


def _null_sql(c: Check) -> str:
    return (f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, "
            f"CAST(count_if({c.column} IS NULL) AS BIGINT) AS null_rows FROM {c.model}")


def _outside_sql(c: Check) -> str:
    values = ", ".join(f"'{v}'" for v in c.values)
    return (f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, CAST({c.column} AS VARCHAR) AS value, "
            f"count(*) AS rows FROM {c.model} WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({values}) "
            f"GROUP BY {c.column}")


CHECK_UNIQUE_SQL = f"WITH {_MODEL_CTES} " + " UNION ALL ".join(_dup_sql(c) for c in UNIQUE_CHECKS)
CHECK_NOT_NULL_SQL = f"WITH {_MODEL_CTES} " + " UNION ALL ".join(_null_sql(c) for c in NOT_NULL_CHECKS)
CHECK_ACCEPTED_VALUES_SQL = (f"WITH {_MODEL_CTES} "
                             + " UNION ALL ".join(_outside_sql(c) for c in ACCEPTED_VALUE_CHECKS))


def _suite_row_sql(c: Check) -> str:
    if c.kind == "unique":
        failures = f"(SELECT count(*) FROM ({_dup_sql(c)}))"
    elif c.kind == "not_null":
        failures = f"(SELECT count(*) FROM {c.model} WHERE {c.column} IS NULL)"
    else:
        failures = f"(SELECT count(*) FROM ({_outside_sql(c)}))"
    return (f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.kind}' AS check_name, "
            f"CAST({failures} AS BIGINT) AS failures, {failures} = 0 AS passed")


CHECK_SUITE_SQL = f"WITH {_MODEL_CTES} " + " UNION ALL ".join(_suite_row_sql(c) for c in SUITE)
