"""Every query with a definite answer equals its reference SQL, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duckdb_result
from touchline.plans import checks, diagnostics, models, monitoring, reports

CASES = {
    "stg_matches": (models.run_stg_matches, models.STG_MATCHES_SQL),
    "stg_teams": (models.run_stg_teams, models.STG_TEAMS_SQL),
    "stg_standings": (models.run_stg_standings, models.STG_STANDINGS_SQL),
    "stg_scorers": (models.run_stg_scorers, models.STG_SCORERS_SQL),
    "team_match_results": (models.run_team_match_results, models.TEAM_MATCH_RESULTS_SQL),
    "fct_matches": (models.run_fct_matches, models.FCT_MATCHES_SQL),
    "tournament_summary": (models.run_tournament_summary, models.TOURNAMENT_SUMMARY_SQL),
    "competition_summary": (models.run_competition_summary, models.COMPETITION_SUMMARY_SQL),
    "publish_models": (models.run_publish_models, models.PUBLISH_MODELS_SQL),
    "check_unique": (checks.run_check_unique, checks.CHECK_UNIQUE_SQL),
    "check_not_null": (checks.run_check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_accepted_values": (checks.run_check_accepted_values, checks.CHECK_ACCEPTED_VALUES_SQL),
    "check_suite": (checks.run_check_suite, checks.CHECK_SUITE_SQL),
    "league_tables": (reports.run_league_tables, reports.LEAGUE_TABLES_SQL),
    "standings_reconciliation": (reports.run_standings_reconciliation, reports.STANDINGS_RECONCILIATION_SQL),
    "scorer_leaderboard": (reports.run_scorer_leaderboard, reports.SCORER_LEADERBOARD_SQL),
    "team_form": (reports.run_team_form, reports.TEAM_FORM_SQL),
    "head_to_head": (reports.run_head_to_head, reports.HEAD_TO_HEAD_SQL),
    "home_advantage": (reports.run_home_advantage, reports.HOME_ADVANTAGE_SQL),
    "scoreline_distribution": (reports.run_scoreline_distribution, reports.SCORELINE_DISTRIBUTION_SQL),
    "rest_days": (reports.run_rest_days, reports.REST_DAYS_SQL),
    "unbeaten_runs": (reports.run_unbeaten_runs, reports.UNBEATEN_RUNS_SQL),
    "cumulative_points": (reports.run_cumulative_points, reports.CUMULATIVE_POINTS_SQL),
    "biggest_wins": (reports.run_biggest_wins, reports.BIGGEST_WINS_SQL),
    "scorer_team_share": (reports.run_scorer_team_share, reports.SCORER_TEAM_SHARE_SQL),
    "knockout_reach": (reports.run_knockout_reach, reports.KNOCKOUT_REACH_SQL),
    "season_summary": (reports.run_season_summary, reports.SEASON_SUMMARY_SQL),
    "fixtures_calendar": (reports.run_fixtures_calendar, reports.FIXTURES_CALENDAR_SQL),
    "team_season_summary": (reports.run_team_season_summary, reports.TEAM_SEASON_SUMMARY_SQL),
    "fixture_congestion": (reports.run_fixture_congestion, reports.FIXTURE_CONGESTION_SQL),
    "team_lookup_misses": (diagnostics.run_team_lookup_misses, diagnostics.TEAM_LOOKUP_MISSES_SQL),
    "team_name_conflicts": (diagnostics.run_team_name_conflicts, diagnostics.TEAM_NAME_CONFLICTS_SQL),
    "stale_fixtures": (diagnostics.run_stale_fixtures, diagnostics.STALE_FIXTURES_SQL),
    "standings_consistency": (diagnostics.run_standings_consistency, diagnostics.STANDINGS_CONSISTENCY_SQL),
    "duplicate_slice_entries": (diagnostics.run_duplicate_slice_entries, diagnostics.DUPLICATE_SLICE_ENTRIES_SQL),
    "season_date_violations": (diagnostics.run_season_date_violations, diagnostics.SEASON_DATE_VIOLATIONS_SQL),
    "score_winner_mismatch": (diagnostics.run_score_winner_mismatch, diagnostics.SCORE_WINNER_MISMATCH_SQL),
    "audit_failure_report": (monitoring.run_audit_failure_report, monitoring.AUDIT_FAILURE_REPORT_SQL),
    "snapshot_coverage": (monitoring.run_snapshot_coverage, monitoring.SNAPSHOT_COVERAGE_SQL),
    "late_landed_files": (monitoring.run_late_landed_files, monitoring.LATE_LANDED_FILES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    run, sql = CASES[name]
    assert_same_rows(run(spark, root), duckdb_result(root, sql))
