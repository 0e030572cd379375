"""Entry points that run a streaming job on a directory of input tables and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.functions.times import parse_instant
from touchline.matches.store import full_time_goals, team_ids
from touchline.streaming import files, forum, matches
from touchline.weather.readings import SUMMARY_MEASURES
from touchline.workspace import Workspace


def stream_match_landing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each match's earliest valid FINISHED update, by fetch order."""
    landed = matches.land_matches(Workspace.scratch(spark, sf_dir)).rows
    kickoff = parse_instant("utc_date").alias("kickoff")
    return landed.select(
        "id", "fetch_id", kickoff, "match_date", *team_ids(), *full_time_goals()
    )


def stream_live_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scoreboard with each match's latest valid state."""
    return matches.update_scoreboard(Workspace.scratch(spark, sf_dir)).rows


def stream_league_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's games, points and goals per season, with corrections applied."""
    return matches.update_league_points(Workspace.scratch(spark, sf_dir)).rows


def stream_match_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return in-play weather for each match that has both a match and a weather document."""
    weather = matches.attach_weather(Workspace.scratch(spark, sf_dir)).rows
    return weather.select("match_id", "kickoff", *SUMMARY_MEASURES)


def stream_comment_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each thread's comment count and total score per five-minute window."""
    return forum.update_comment_rates(Workspace.scratch(spark, sf_dir)).rows


def stream_thread_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each thread's latest header, comment count and top ten comment IDs."""
    documents = forum.update_thread_documents(Workspace.scratch(spark, sf_dir)).rows
    return documents.withColumn("top_comment_ids", col("comments.id")).drop("comments")


def stream_file_convert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts of converted files, failed files and rows written per landing folder."""
    return files.convert_arriving_files(Workspace.scratch(spark, sf_dir)).rows
