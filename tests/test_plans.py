"""Physical plan shape of the main models: JVM-only expressions, one scan, pushed filters."""

from __future__ import annotations

from touchline.plans import checks, models, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tournament_table_scans_matches_once_without_python(spark, sf001):
    plan = _plan(models.run_tournament_summary(spark, sf001))
    assert plan.count("match_records.parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EqualTo(competition_code,WC)" in plan and "EqualNullSafe(status,FINISHED)" in plan


def test_fact_table_and_checks_have_no_cartesian_products(spark, sf001):
    for df in (models.run_fct_matches(spark, sf001), checks.run_check_suite(spark, sf001),
               reports.run_standings_reconciliation(spark, sf001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan


def test_team_results_need_no_shuffle(spark, sf001):
    plan = _plan(models.run_team_match_results(spark, sf001))
    assert "Exchange" not in plan
    assert "Generate inline" in plan


def test_check_suite_reads_each_model_once(spark, sf001):
    assert _plan(checks.run_check_suite(spark, sf001)).count("match_records.parquet") <= 4
