"""Laws of the models, and exact rounding of averages."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.plans import models


def _reference_round(n: int, d: int) -> Decimal:
    return (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=20))
def test_rounded_ratio_is_exact_half_away_from_zero(spark, pairs):
    pairs = pairs + [(201, 200), (1, 201), (-201, 200), (5, 1000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(fb.rounded_ratio(F.col("n"), F.col("d")).alias("v")).collect()]
    assert got == [_reference_round(n, d) for n, d in pairs]


def test_two_rows_per_finished_match_and_balanced_goals(spark, odd):
    stg = models.run_stg_matches(spark, odd)
    results = models.team_match_results(stg)
    finished = stg.where("is_finished").count()
    assert results.count() == 2 * finished
    sums = results.agg(F.sum("goals_scored"), F.sum("goals_conceded")).first()
    assert sums[0] == sums[1]
    per_match = results.groupBy("match_id").count().where("count <> 2").count()
    assert per_match == 0


def test_world_cup_rows_of_competition_summary_equal_tournament_table(spark, sf001):
    summary = models.run_competition_summary(spark, sf001).where(F.col("competition_code") == "WC")
    table = models.run_tournament_summary(spark, sf001)
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    left = sorted((tuple(r) for r in summary.drop("competition_code", "rank").collect()), key=key)
    right = sorted((tuple(r) for r in table.collect()), key=key)
    assert left == right
    ordered = [(r.total_points, r.goal_difference) for r in table.collect()]
    assert ordered == sorted(ordered, key=lambda x: (-x[0], -x[1]))
