"""Cheap operational views: load log summary, landing coverage, late files and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schemas
from touchline.functions import football as fb
from touchline.functions import grouped
from touchline.plans import models as m
from touchline.sources import tables


def audit_failure_report(audit: DataFrame) -> DataFrame:
    """Attempts, errors, empty loads and latest outcomes per competition and endpoint."""
    err = F.col("status") == "error"
    ok = F.col("status") == "success"
    return audit.groupBy("competition_code", "endpoint").agg(
        F.count(F.lit(1)).alias("attempts"),
        fb.count_where(err).alias("errors"),
        fb.count_where(ok & (F.col("records_loaded") == 0)).alias("zero_loads"),
        F.max(F.when(ok, F.col("extracted_at"))).alias("last_success_at"),
        F.max(F.when(err, F.col("extracted_at"))).alias("last_error_at"),
        F.max_by(F.when(err, F.col("error_message")),
                 F.when(err, F.struct("extracted_at", "id"))).alias("last_error_message"))


def snapshot_coverage(snapshots: DataFrame) -> DataFrame:
    """Which of the four endpoints each landed competition folder lacks."""
    expected = F.array(*[F.lit(e) for e in sorted(schemas.ENDPOINTS)])
    return (snapshots.groupBy("competition_code", "extraction_date")
            .agg(F.collect_set("endpoint").alias("_present"))
            .select("competition_code", "extraction_date",
                    F.size(F.array_intersect("_present", expected)).cast("int").alias("present"),
                    F.array_sort(F.array_except(expected, "_present")).alias("missing")))


LATE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("competition_code", T.StringType()),
    T.StructField("endpoint", T.StringType()), T.StructField("extraction_date", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()), T.StructField("newer_landed_before", T.LongType()),
])


def late_landed_files(snapshots: DataFrame) -> DataFrame:
    """Files that landed after a newer-dated file of the same competition and endpoint.

    One group per (competition, endpoint) holds one row per folder date, so a
    group is bounded by the number of days landed, not by data volume; only
    the small metadata columns travel, never the bodies.
    """
    meta = snapshots.select("file_path", "competition_code", "endpoint", "extraction_date", "landed_at")
    return meta.groupBy("competition_code", "endpoint").applyInPandas(grouped.count_newer_landed_before, LATE_SCHEMA)


def approx_distinct_teams(matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct team ids per competition (one pass, mergeable)."""
    sides = matches.select("competition_code", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    return sides.groupBy("competition_code").agg(
        F.approx_count_distinct("team_id", rsd).cast("long").alias("approx_teams"))


def approx_goal_quantiles(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of goals per finished match.

    ``percentile_approx`` keeps a bounded summary per group that merges across
    tasks, with rank error at most n / accuracy.
    """
    stg = m.stg_matches(matches).where(F.col("is_finished"))
    q = F.percentile_approx("total_goals", [0.5, 0.9, 0.99], accuracy)
    return (stg.groupBy("competition_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("competition_code", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def frequent_scorelines(matches: DataFrame, support: float = 0.01) -> DataFrame:
    """Scorelines making up at least ``support`` of a competition's finished matches.

    Scorelines form a tiny key domain, so exact counts with map-side combining
    cost no more than a sketch and meet any error bound; only the small
    per-scoreline counts are shuffled.
    """
    stg = m.stg_matches(matches).where(F.col("is_finished"))
    counts = stg.groupBy("competition_code", "home_score", "away_score").agg(
        F.count(F.lit(1)).alias("est_matches"))
    total = F.sum("est_matches").over(Window.partitionBy("competition_code"))
    return (counts.withColumn("_n", total)
            .where(F.col("est_matches") >= F.col("_n") * F.lit(support))
            .select("competition_code", "home_score", "away_score", "est_matches"))


def run_audit_failure_report(spark: SparkSession, root: str) -> DataFrame:
    return audit_failure_report(tables.load_audit(spark, root))


def run_snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_coverage(tables.snapshot_files(spark, root))


def run_late_landed_files(spark: SparkSession, root: str) -> DataFrame:
    return late_landed_files(tables.snapshot_files(spark, root))


def run_approx_distinct_teams(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_teams(tables.matches(spark, root))


def run_approx_goal_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_goal_quantiles(tables.matches(spark, root))


def run_approx_frequent_scorelines(spark: SparkSession, root: str) -> DataFrame:
    return frequent_scorelines(tables.matches(spark, root))


# Reference SQL (DuckDB dialect) over the tables registered under their storage names.

AUDIT_FAILURE_REPORT_SQL = """
SELECT competition_code, endpoint, count(*) AS attempts,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE status = 'success' AND records_loaded = 0) AS BIGINT) AS zero_loads,
       max(extracted_at) FILTER (WHERE status = 'success') AS last_success_at,
       max(extracted_at) FILTER (WHERE status = 'error') AS last_error_at,
       arg_max_null(error_message, (extracted_at, id)) FILTER (WHERE status = 'error') AS last_error_message
FROM load_audit GROUP BY competition_code, endpoint"""

SNAPSHOT_COVERAGE_SQL = """
SELECT competition_code, extraction_date, CAST(count(DISTINCT endpoint) AS INTEGER) AS present,
       list_sort(list_filter(['matches', 'scorers', 'standings', 'teams'],
                             lambda e: NOT list_contains(list(endpoint), e))) AS missing
FROM snapshot_files GROUP BY competition_code, extraction_date"""

LATE_LANDED_FILES_SQL = """
SELECT f.file_path, f.competition_code, f.endpoint, f.extraction_date, f.landed_at,
       count(*) AS newer_landed_before
FROM snapshot_files f JOIN snapshot_files g
  ON f.competition_code = g.competition_code AND f.endpoint = g.endpoint
 AND g.extraction_date > f.extraction_date AND g.landed_at < f.landed_at
GROUP BY ALL"""
