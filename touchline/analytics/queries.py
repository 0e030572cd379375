"""Entry points that run each analytics query on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import (
    elo,
    fan_voice,
    fans,
    outlook,
    results,
    strength,
    weather,
)
from touchline.analytics.results import read_results
from touchline.discussions.records import DISCUSSION_STORE
from touchline.discussions.threads import get_latest_threads
from touchline.linking.search import find_best_matches
from touchline.matches.processed import read_matches
from touchline.matches.store import MATCH_STORE
from touchline.models.mood import fit_mood_model
from touchline.weather.processed import read_documents_with_kickoff
from touchline.weather.readings import compute_observed_means
from touchline.weather.store import WEATHER_STORE
from touchline.workspace import Workspace


def league_table_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild each season's overall, home and away tables from the stored results."""
    return results.build_league_tables(read_results(Workspace.scratch(spark, sf_dir)))


def team_rolling_form(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each team's form and unbeaten run before each game."""
    return results.compute_rolling_form(read_results(Workspace.scratch(spark, sf_dir)))


def elo_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute both teams' Elo ratings before and after each game."""
    return elo.elo_ratings(read_results(Workspace.scratch(spark, sf_dir)))


def team_strength_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each team's record and Colley rating, which adjusts for strength of schedule."""
    return strength.compute_colley_ratings(
        read_results(Workspace.scratch(spark, sf_dir))
    )


def season_outlook(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each team's final points and title probability for seasons in progress."""
    workspace = Workspace.scratch(spark, sf_dir)
    return outlook.simulate_season_outlook(workspace.input("match_feed"), workspace.now)


def weather_goal_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate goals and home wins by competition, temperature band and wet or dry conditions."""
    workspace = Workspace.scratch(spark, sf_dir)
    return weather.aggregate_goals_by_weather(
        read_results(workspace),
        compute_observed_means(read_documents_with_kickoff(workspace)),
    )


def approx_weather_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate temperature, wind and precipitation quantiles per country and calendar month."""
    workspace = Workspace.scratch(spark, sf_dir)
    return weather.estimate_weather_quantiles(
        workspace.read(WEATHER_STORE), workspace.read(MATCH_STORE)
    )


def comment_phase_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate comment activity before, during and after each match."""
    workspace = Workspace.scratch(spark, sf_dir)
    matches = read_matches(workspace)
    links = find_best_matches(
        get_latest_threads(workspace.input("forum_threads")), matches
    )
    return fans.aggregate_activity_by_phase(
        workspace.input("forum_comments"), links, matches
    )


def fan_reaction_by_result(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate comment volume by team and outcome (win, draw or loss)."""
    workspace = Workspace.scratch(spark, sf_dir)
    return fans.aggregate_comment_volume_by_result(
        read_results(workspace), workspace.read(DISCUSSION_STORE)
    )


def approx_fan_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct comment authors per day, per month and overall."""
    return fans.estimate_distinct_fans(
        Workspace.scratch(spark, sf_dir).input("forum_comments")
    )


def approx_frequent_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the terms that make up at least 0.5% of a month's comment tokens."""
    return fans.find_frequent_terms(
        Workspace.scratch(spark, sf_dir).input("forum_comments")
    )


def representative_fan_comment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the comment that best represents each discussed match's dominant sentiment."""
    workspace = Workspace.scratch(spark, sf_dir)
    records = workspace.read(DISCUSSION_STORE)
    comments = workspace.input("forum_comments")
    return fan_voice.select_representative_comments(
        records, comments, fit_mood_model(comments)
    )
