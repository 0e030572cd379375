"""Entry points for model training and prediction against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import humidity, mood, outcome, regimes
from touchline.workspace import Workspace


def match_outcome_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict home, draw and away probabilities for results after the training cutoff."""
    return outcome.train_outcome_model(Workspace.scratch(spark, sf_dir)).rows


def comment_mood_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each comment's sentiment as positive, negative or neutral."""
    return mood.train_mood_model(Workspace.scratch(spark, sf_dir)).rows


def humidity_gap_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate humidity for missing values and for all readings after the training cutoff."""
    return humidity.train_humidity_model(Workspace.scratch(spark, sf_dir)).rows


def weather_regimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each match to one of six weather clusters."""
    return regimes.cluster_weather(Workspace.scratch(spark, sf_dir)).rows
