"""Predict home, draw and away probabilities from data available before the match date."""

from datetime import datetime

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    log,
    signum,
    when,
)

from touchline.analytics.results import read_results, unpivot_team_results
from touchline.functions.numbers import clamp
from touchline.models import training
from touchline.operators.frames import measure
from touchline.operators.joins import asof_join
from touchline.sources.scratch import materialize_with_metrics
from touchline.standings.history import (
    join_latest_standings,
    explode_match_sides,
    pivot_match_sides,
)
from touchline.standings.store import STANDINGS_STORE
from touchline.workspace import JobResult, Workspace, job

NAME = "match_outcome"
OUTCOMES = {"H": "p_home", "D": "p_draw", "A": "p_away"}

# Smoothing pseudo-count: each team starts with this many games of average performance.
PRIOR_GAMES = 8
PRIOR_POINTS_PER_GAME = 1.37
# Cap the goal margin, since larger wins add little information about team strength.
MAX_GOAL_MARGIN = 4

_TEAM_METRICS = ("margin", "points", "published_points")
_FEATURES = (*_TEAM_METRICS, "mismatch")


def build_outcome_features(
    results: DataFrame, standings_documents: DataFrame
) -> DataFrame:
    """Build each result's `label` and home-minus-away features from data before the match date."""
    margin = clamp(
        col("goals_for") - col("goals_against"), -MAX_GOAL_MARGIN, MAX_GOAL_MARGIN
    )
    # Each team has one row per date, so the number of dates bounds the window partition size.
    cumulative_window = Window.partitionBy("team_id").orderBy("played_on")
    sum_inputs = {"games": lit(1), "margin_sum": margin, "points_sum": col("points")}
    running_totals = (
        unpivot_team_results(results)
        .groupBy("team_id", col("match_date").alias("played_on"))
        .agg(*(F.sum(value).alias(name) for name, value in sum_inputs.items()))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in sum_inputs})
    )
    sides = explode_match_sides(results)
    prematch_totals = asof_join(
        sides, running_totals, ["team_id"], "match_date", "played_on"
    )
    standings = join_latest_standings(
        sides, standings_documents, "played_games", "points"
    )
    team_metrics = prematch_totals.join(standings, ["match_id", "at_home"]).withColumns(
        {
            "margin": _smoothed_mean_above_prior("margin_sum", "games", 0),
            "points": _smoothed_mean_above_prior(
                "points_sum", "games", PRIOR_POINTS_PER_GAME
            ),
            "published_points": _smoothed_mean_above_prior(
                "points", "played_games", PRIOR_POINTS_PER_GAME
            ),
        }
    )
    label = 1 - signum(col("home_goals") - col("away_goals"))
    metric_diffs = (
        (col(f"home.{name}") - col(f"away.{name}")).alias(name)
        for name in _TEAM_METRICS
    )
    return (
        results.join(pivot_match_sides(team_metrics, *_TEAM_METRICS), "match_id")
        .select("match_id", "kickoff", label.alias("label"), *metric_diffs)
        .withColumn("mismatch", F.abs("margin"))
    )


def predict_outcomes(model: Model, features: DataFrame) -> DataFrame:
    """Return each match's `actual` outcome and the predicted probability of each outcome."""
    probabilities = training.probabilities()
    return model.transform(_assemble_features(features)).select(
        "match_id",
        get(lit(list(OUTCOMES)), col("label").cast("int")).alias("actual"),
        *(
            probabilities[label].alias(name)
            for label, name in enumerate(OUTCOMES.values())
        ),
    )


@job
def train_outcome_model(
    workspace: Workspace, cutoff: datetime = training.CUTOFF
) -> JobResult:
    """Fit multinomial logistic regression on results before the cutoff and predict later ones."""
    is_training = col("kickoff") < cutoff
    features, class_counts = materialize_with_metrics(
        build_outcome_features(
            read_results(workspace), workspace.read(STANDINGS_STORE)
        ),
        **{
            code: count_if(is_training & (col("label") == label))
            for label, code in enumerate(OUTCOMES)
        },
    )
    zero_features = dict.fromkeys(_FEATURES, lit(0.0))
    train_df = training.with_prior(
        features.filter(is_training), [0.0, 1.0, 2.0], **zero_features
    )
    regression = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    model = training.save_model(
        workspace, NAME, regression.fit(_assemble_features(train_df))
    )

    predictions = predict_outcomes(model, features.filter(~is_training))
    class_priors = {
        code: lit((count + 1) / (sum(class_counts.values()) + 3))
        for code, count in class_counts.items()
    }
    probabilities = {code: col(name) for code, name in OUTCOMES.items()}
    metrics = measure(
        predictions, log_loss=_log_loss(probabilities), baseline=_log_loss(class_priors)
    )
    return JobResult(predictions, metrics)


def _assemble_features(df: DataFrame) -> DataFrame:
    return training.with_features(df, _FEATURES)


def _smoothed_mean_above_prior(
    sum_col: str, count_col: str, prior_mean: float
) -> Column:
    """Return the mean's deviation from `prior_mean`, shrunk towards zero, or 0 if unknown."""
    count = greatest(col(count_col).cast("double"), lit(0))
    deviation = (col(sum_col) - prior_mean * count) / (count + PRIOR_GAMES)
    return clamp(
        coalesce(when(count > 0, deviation), lit(0.0)),
        -MAX_GOAL_MARGIN,
        MAX_GOAL_MARGIN,
    )


def _log_loss(probabilities: dict[str, Column]) -> Column:
    true_class_prob = coalesce(
        *(when(col("actual") == code, p) for code, p in probabilities.items())
    )
    return -avg(log(true_class_prob))
