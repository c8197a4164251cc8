"""Team strength and match outcome models, fitted with Spark jobs over the match history.

Every model reads the whole finished-match history. Iterative fits (the
random-walk ranking and the Poisson goal model) run one small distributed job
per step over team-level tables and checkpoint their state, so lineage stays
short; the outcome and style models use Spark MLlib estimators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions import football as fb
from touchline.operators.merge import materialize
from touchline.plans import models as m
from touchline.sources import tables

OUTCOMES = [fb.HOME_TEAM, fb.DRAW, fb.AWAY_TEAM]


def _decided(matches: DataFrame) -> DataFrame:
    """Finished matches between two known, different teams."""
    stg = m.stg_matches(matches)
    return stg.where(F.col("is_finished") & F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
                     & (F.col("home_team_id") != F.col("away_team_id")))


# Random-walk strength ranking ------------------------------------------------------------

def team_strength_ranking(matches: DataFrame, damping: float = 0.85, tolerance: float = 1e-7,
                          max_iterations: int = 400, steps_per_pass: int = 20) -> DataFrame:
    """Stationary score of a random walk that follows losses to the teams that inflicted them.

    Each decided match adds weight 1 from loser to winner, or 0.5 each way for a
    draw. The score solves s = (1 - d)/N + d * (s P + dangling mass / N) and
    sums to one. Both uniform terms are the same for every team, so s is
    proportional to the solution of y = 1/N + d * y P, which is iterated without
    any per-step global sum and normalised once at the end. Each pass unrolls
    several steps over the team-level tables and writes the result, so plans
    stay small; iteration stops when a pass changes no score by more than
    ``tolerance`` times the mean score, and raises if it never gets there.
    """
    spark = matches.sparkSession
    games = _decided(matches)
    w = F.col("winner")
    edges = games.select(F.inline(F.array(
        F.struct(F.col("away_team_id").alias("src"), F.col("home_team_id").alias("dst"),
                 F.when(w == fb.HOME_TEAM, 1.0).when(w == fb.DRAW, 0.5).otherwise(0.0).alias("w")),
        F.struct(F.col("home_team_id").alias("src"), F.col("away_team_id").alias("dst"),
                 F.when(w == fb.AWAY_TEAM, 1.0).when(w == fb.DRAW, 0.5).otherwise(0.0).alias("w")))))
    edges = edges.where(F.col("w") > 0).groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = materialize(edges.join(out_weight, "src")
                              .select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out_w")).alias("p")))
    nodes = materialize(games.select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).distinct())
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "team_id bigint, score double, rank int")
    base = F.lit(1.0 / n)
    scores = nodes.select("team_id", base.alias("y"))
    for _ in range(0, max_iterations, steps_per_pass):
        previous = scores
        current = scores
        for _ in range(steps_per_pass):
            flow = (transitions.join(current.select(F.col("team_id").alias("src"), "y"), "src")
                    .groupBy("dst").agg(F.sum(F.col("y") * F.col("p")).alias("inflow")))
            current = (nodes.join(flow, nodes.team_id == flow.dst, "left")
                       .select("team_id", (base + F.coalesce("inflow", F.lit(0.0))).alias("y")))
        scores = materialize(current)
        change = (scores.join(previous.withColumnRenamed("y", "y_prev"), "team_id")
                  .agg(F.max(F.abs(F.col("y") - F.col("y_prev")))).first()[0])
        if change is not None and change < tolerance / n:
            break
    else:
        raise RuntimeError(f"the ranking has not converged after {max_iterations} steps")
    total = scores.agg(F.sum("y")).first()[0]
    return ranked(scores.select("team_id", (F.col("y") / F.lit(total)).alias("score")))


def ranked(scores: DataFrame) -> DataFrame:
    """Adds each row's rank by falling score; equal scores share a rank.

    Rows are cut into ranges of scores, which keep equal ones together, and each range ranks its own rows. Only the sizes of
    the ranges, one row each, meet in a single task.
    """
    ranges = materialize(scores.repartitionByRange(F.desc("score")).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.rank().over(Window.partitionBy("_range").orderBy(F.desc("score")))
    return ranges.join(sizes, "_range").select(*scores.columns, (within + F.col("_before")).cast("int").alias("rank"))


# Outcome model ----------------------------------------------------------------------------

FORM_FEATURES = ["ppg", "gd_pg", "played"]

# Pseudo-matches of average form blended into a team's season-to-date record, so
# a team with few matches so far is pulled towards the average.
FORM_PRIOR_MATCHES = 5.0
AVERAGE_POINTS = 1.37


def _pre_kickoff_form(matches: DataFrame) -> DataFrame:
    """Each team's season-to-date record from finished matches that kicked off before each of its matches.

    Team strength shifts between seasons, so the record covers the current
    competition season only. One row per (match, side) of every match with a
    kickoff, finished or not; windows are partitioned by team, competition and
    season and ordered by kickoff time, with frames ending just before the
    current kickoff, so no match sees its own result or anything later.
    """
    stg = m.stg_matches(matches).where(F.col("match_date").isNotNull())
    finished = F.col("is_finished")
    w = F.col("winner")

    def side(team, opp, own, other, tag):
        res = fb.side_result(w, own, other)
        return F.struct(F.col(f"{team}_team_id").alias("team_id"), F.lit(tag).alias("side"),
                        F.when(finished, fb.points_for(res)).alias("pts"),
                        F.when(finished, F.col(f"{team}_score") - F.col(f"{opp}_score")).alias("gd"))

    sides = (stg.select("match_id", "competition_code", "season_id",
                        fb.wall_clock_seconds("match_date").alias("t"),
                        F.inline(F.array(side("home", "away", fb.HOME_TEAM, fb.AWAY_TEAM, "home"),
                                         side("away", "home", fb.AWAY_TEAM, fb.HOME_TEAM, "away"))))
             .where(F.col("team_id").isNotNull()))
    before = (Window.partitionBy("team_id", "competition_code", "season_id").orderBy("t")
              .rangeBetween(Window.unboundedPreceding, -1))
    played = F.count("pts").over(before)
    k = F.lit(FORM_PRIOR_MATCHES)
    return sides.select(
        "match_id", "side", played.cast("double").alias("played"),
        ((F.coalesce(F.sum("pts").over(before), F.lit(0)) + k * AVERAGE_POINTS) / (played + k)).alias("ppg"),
        (F.coalesce(F.sum("gd").over(before), F.lit(0)) / (played + k)).alias("gd_pg"))


def outcome_features(matches: DataFrame) -> DataFrame:
    """Matches with both sides' pre-kickoff season form as model features."""
    form = _pre_kickoff_form(matches)
    home = form.where(F.col("side") == "home").select("match_id", *[F.col(c).alias(f"home_{c}") for c in FORM_FEATURES])
    away = form.where(F.col("side") == "away").select("match_id", *[F.col(c).alias(f"away_{c}") for c in FORM_FEATURES])
    stg = m.stg_matches(matches).select("match_id", "match_date", "status", "is_finished", "winner")
    joined = stg.join(home, "match_id", "left").join(away, "match_id", "left")
    joined = joined.fillna({"home_ppg": AVERAGE_POINTS, "away_ppg": AVERAGE_POINTS, "home_gd_pg": 0.0,
                            "away_gd_pg": 0.0, "home_played": 0.0, "away_played": 0.0})
    return (joined.withColumn("ppg_diff", F.col("home_ppg") - F.col("away_ppg"))
            .withColumn("gd_diff", F.col("home_gd_pg") - F.col("away_gd_pg")))


MODEL_INPUTS = ["ppg_diff", "gd_diff"]


def _label() -> F.Column:
    w = F.col("winner")
    return F.when(w == fb.HOME_TEAM, 0.0).when(w == fb.DRAW, 1.0).when(w == fb.AWAY_TEAM, 2.0)


def fit_outcome_model(features: DataFrame, cutoff: str = "2026-07-01", reg: float = 0.01, max_iterations: int = 200):
    """Multinomial logistic regression on decided matches that kicked off before ``cutoff``.

    Raises if the fit has not converged after ``max_iterations`` steps.
    """
    train = (features.where(F.col("is_finished") & F.col("winner").isin(*OUTCOMES)
                            & (F.col("match_date") < F.lit(cutoff).cast("timestamp_ntz")))
             .withColumn("label", _label()))
    assembler = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features")
    lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=max_iterations, tol=1e-9)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    if model.stages[-1].summary.totalIterations >= max_iterations:
        raise RuntimeError(f"the outcome model has not converged after {max_iterations} steps")
    return model


def _probabilities(model, frame: DataFrame) -> DataFrame:
    scored = model.transform(frame).withColumn("_p", vector_to_array("probability"))
    total = F.col("_p")[0] + F.col("_p")[1] + F.col("_p")[2]
    return scored.select("*", (F.col("_p")[0] / total).alias("p_home_win"), (F.col("_p")[1] / total).alias("p_draw"),
                         (F.col("_p")[2] / total).alias("p_away_win")).drop("_p")


def outcome_model(matches: DataFrame, cutoff: str = "2026-07-01") -> DataFrame:
    """Home win, draw and away win probabilities for every scheduled or timed fixture."""
    features = materialize(outcome_features(matches))
    model = fit_outcome_model(features, cutoff)
    upcoming = features.where(F.col("status").isin("SCHEDULED", "TIMED"))
    return _probabilities(model, upcoming).select("match_id", "p_home_win", "p_draw", "p_away_win")


def outcome_log_loss(matches: DataFrame, cutoff: str = "2026-07-01", until: str = "2027-01-01") -> tuple[float, float]:
    """Held-out mean log-loss of the model and of constant training class rates."""
    features = materialize(outcome_features(matches))
    model = fit_outcome_model(features, cutoff)
    decided = features.where(F.col("is_finished") & F.col("winner").isin(*OUTCOMES)).withColumn("label", _label())
    train = decided.where(F.col("match_date") < F.lit(cutoff).cast("timestamp_ntz"))
    test = decided.where(F.col("match_date").between(F.lit(cutoff).cast("timestamp_ntz"),
                                                     F.lit(until).cast("timestamp_ntz")))
    rates = train.groupBy("label").count().collect()
    total = sum(r["count"] for r in rates)
    prior = {int(r["label"]): r["count"] / total for r in rates}
    scored = _probabilities(model, test)
    picked = (F.when(F.col("label") == 0, F.col("p_home_win")).when(F.col("label") == 1, F.col("p_draw"))
              .otherwise(F.col("p_away_win")))
    base = F.when(F.col("label") == 0, prior.get(0, 1e-15)).when(F.col("label") == 1, prior.get(1, 1e-15)).otherwise(
        prior.get(2, 1e-15))
    row = scored.agg(F.avg(-F.log(picked)).alias("model"), F.avg(-F.log(base)).alias("base")).first()
    return float(row["model"]), float(row["base"])


# Poisson goal strength model ---------------------------------------------------------------

def _damped(previous, proposed):
    """Geometric mean of the previous and proposed value.

    Updating attack, defence and home factor simultaneously lets a common scale
    error flip sign every step; averaging on the log scale removes that
    oscillation and leaves the fixed point unchanged.
    """
    return F.when((previous > 0) & (proposed > 0), F.sqrt(previous * proposed)).otherwise(proposed)


def goal_strength_model(matches: DataFrame, max_iterations: int = 500, tolerance: float = 1e-5,
                        check_every: int = 5) -> DataFrame:
    """Attack and defence strength per team and one home factor explaining goals scored.

    Goals of a side are modelled as Poisson with mean attack(team) *
    defence(opponent) * home (home side only). The maximum-likelihood fit
    iterates the closed-form scaling updates simultaneously, damped on the log
    scale: each step is a single aggregation over team sides joined to the team-level strengths
    (one row per team), checkpointed to keep lineage short. Attacks are
    normalised to a geometric mean of one at the end. Output per team: attack,
    defence (relative to an average side), the shared home factor, expected
    goals for and against per match against an average opponent on neutral
    ground, and the matches used.
    """
    games = _decided(matches)
    sides = materialize(games.select(F.inline(F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opp_id"),
                 F.lit(True).alias("home"), F.col("home_score").cast("double").alias("goals")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opp_id"),
                 F.lit(False).alias("home"), F.col("away_score").cast("double").alias("goals")))))
        .groupBy("team_id", "opp_id", "home").agg(F.sum("goals").alias("goals"), F.count(F.lit(1)).alias("n")))
    totals = materialize(
        sides.groupBy("team_id").agg(F.sum("goals").alias("scored"), F.sum("n").alias("matches"))
        .join(sides.groupBy(F.col("opp_id").alias("team_id")).agg(F.sum("goals").alias("conceded")), "team_id"))
    home_goals = sides.where("home").agg(F.sum("goals")).first()[0] or 0.0
    strengths = materialize(totals.select("team_id", F.lit(1.0).alias("attack"), F.lit(1.0).alias("defence")))
    home = 1.0
    for step in range(1, max_iterations + 1):
        own = strengths.select("team_id", F.col("attack").alias("a"))
        opp = strengths.select(F.col("team_id").alias("opp_id"), F.col("defence").alias("d"))
        h = F.when(F.col("home"), F.lit(home)).otherwise(F.lit(1.0)) * F.col("n")
        # Each side contributes exposure to its team's attack, to its opponent's
        # defence, and (home sides only) to the home factor.
        rows = sides.join(own, "team_id").join(opp, "opp_id").select(F.inline(F.array(
            F.struct(F.col("team_id").alias("key"), F.lit("a").alias("part"), (F.col("d") * h).alias("x")),
            F.struct(F.col("opp_id").alias("key"), F.lit("d").alias("part"), (F.col("a") * h).alias("x")),
            F.struct(F.lit(None).cast("long").alias("key"), F.lit("h").alias("part"),
                     F.when(F.col("home"), F.col("a") * F.col("d") * F.col("n")).otherwise(F.lit(0.0)).alias("x")))))
        exposure = materialize(rows.groupBy("key", "part").agg(F.sum("x").alias("x")))
        home_exposure = exposure.where(F.col("part") == "h").first()["x"]
        a_den = exposure.where(F.col("part") == "a").select(F.col("key").alias("team_id"), F.col("x").alias("a_den"))
        d_den = exposure.where(F.col("part") == "d").select(F.col("key").alias("team_id"), F.col("x").alias("d_den"))
        raw_a = F.coalesce(F.try_divide(F.col("scored"), F.col("a_den")), F.lit(0.0))
        raw_d = F.coalesce(F.try_divide(F.col("conceded"), F.col("d_den")), F.lit(0.0))
        updated = materialize(
            totals.join(a_den, "team_id").join(d_den, "team_id").join(strengths, "team_id")
            .select("team_id", F.col("attack").alias("prev_a"), F.col("defence").alias("prev_d"),
                    _damped(F.col("attack"), raw_a).alias("attack"), _damped(F.col("defence"), raw_d).alias("defence")))
        next_home = (home * (home_goals / home_exposure)) ** 0.5 if home_exposure else 1.0
        done = False
        if step % check_every == 0:
            change = updated.agg(F.max(F.greatest(F.abs(F.col("attack") * F.col("defence")
                                                        - F.col("prev_a") * F.col("prev_d")),
                                                  F.abs(F.col("attack") - F.col("prev_a"))))).first()[0]
            done = (change or 0.0) < tolerance and abs(next_home - home) < tolerance
        strengths, home = updated.select("team_id", "attack", "defence"), next_home
        if done:
            break
    else:
        raise RuntimeError(f"the strengths have not converged after {max_iterations} steps")
    geo = strengths.where(F.col("attack") > 0).agg(F.exp(F.avg(F.log("attack")))).first()[0] or 1.0
    normalised = strengths.select("team_id", (F.col("attack") / geo).alias("attack"), (F.col("defence") * geo).alias("defence"))
    mean_defence = (normalised.where(F.col("defence") > 0).agg(F.exp(F.avg(F.log("defence")))).first()[0] or 1.0)
    out = normalised.join(totals.select("team_id", "matches"), "team_id")
    return out.select("team_id", "attack", (F.col("defence") / mean_defence).alias("defence"),
                      F.lit(home).alias("home_advantage"),
                      (F.col("attack") * mean_defence).alias("expected_goals_for"),
                      F.col("defence").alias("expected_goals_against"),
                      F.col("matches").cast("long").alias("matches"))


# Style clusters ---------------------------------------------------------------------------

STYLE_FEATURES = ["goals_for_pg", "goals_against_pg", "draw_rate", "home_points_pg", "away_points_pg",
                  "clean_sheet_rate"]


def team_style_profiles(matches: DataFrame) -> DataFrame:
    """Per-team scoring, conceding, draw and home-away profile over all finished matches."""
    rows = m.team_match_results(m.stg_matches(matches)).where(F.col("team_id").isNotNull())
    home = F.col("home_away") == "HOME"
    agg = rows.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("goals_scored").alias("goals_for_pg"), F.avg("goals_conceded").alias("goals_against_pg"),
        F.avg(F.when(F.col("result") == fb.DRAW, 1.0).otherwise(0.0)).alias("draw_rate"),
        F.avg(F.when(home, F.col("points_earned"))).alias("home_points_pg"),
        F.avg(F.when(~home, F.col("points_earned"))).alias("away_points_pg"),
        F.avg(F.when(F.col("goals_conceded") == 0, 1.0).otherwise(0.0)).alias("clean_sheet_rate"))
    return agg.fillna(0.0, subset=STYLE_FEATURES)


def team_style_clusters(matches: DataFrame, k: int = 4, max_iterations: int = 100, seed: int = 7) -> DataFrame:
    """KMeans over standardised profiles of all teams, each weighing as much as it has matches.

    Raises when the centres still move after ``max_iterations`` steps.
    """
    profiles = materialize(team_style_profiles(matches))
    assembler = VectorAssembler(inputCols=STYLE_FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", weightCol="matches",
                    maxIter=max_iterations, tol=1e-6)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    if model.stages[-1].summary.numIter >= max_iterations:
        raise RuntimeError(f"the clusters have not converged after {max_iterations} steps")
    return model.transform(profiles).select("team_id", F.col("cluster").cast("int").alias("cluster"), "matches",
                                            *STYLE_FEATURES)


def run_team_strength_ranking(spark: SparkSession, root: str) -> DataFrame:
    return team_strength_ranking(tables.matches(spark, root))


def run_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    return outcome_model(tables.matches(spark, root))


def run_goal_strength_model(spark: SparkSession, root: str) -> DataFrame:
    return goal_strength_model(tables.matches(spark, root))


def run_team_style_clusters(spark: SparkSession, root: str) -> DataFrame:
    return team_style_clusters(tables.matches(spark, root))
