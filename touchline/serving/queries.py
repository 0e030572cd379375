"""Query entry points for the serving layer, each run against a directory of input tables."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from touchline.leagues.dimensions import TEAMS, build_league_dimension
from touchline.matches.processed import read_matches
from touchline.operators.nesting import split_struct_array
from touchline.serving import documents, pages, upcoming
from touchline.sources.landing import ARTICLE_FOLDER
from touchline.sources.scratch import materialize
from touchline.standings.processed import TEAM_DETAIL_COLUMNS
from touchline.workspace import Workspace

FIRST_SYNC_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def match_documents_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync and return the match documents, using the latest league records from the feed."""
    workspace = Workspace.scratch(spark, sf_dir)
    leagues = build_league_dimension(workspace.input("league_feed"))
    return documents.sync_match_documents(workspace, leagues).rows.drop(
        "match_week", "synced_at"
    )


def standings_documents_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync and return the standings documents, with team details split into a `teams` array."""
    standings_documents = documents.sync_standings_documents(
        Workspace.scratch(spark, sf_dir)
    ).rows
    return split_struct_array(
        standings_documents.drop("synced_at"),
        "league_table",
        "teams",
        TEAM_DETAIL_COLUMNS,
    )


def upcoming_matches_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync and return tomorrow's fixtures."""
    return upcoming.sync_upcoming_matches(
        Workspace.scratch(spark, sf_dir), "tomorrow"
    ).rows


def summaries_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the summary documents after one sync as of the start of 2025 and one as of now.

    `sync_run` identifies the run that inserted each document.
    """
    workspace = Workspace.scratch(spark, sf_dir)
    documents.sync_summaries(replace(workspace, now=FIRST_SYNC_TIME), FIRST_SYNC_TIME)
    sync_run = when(col("synced_at") == FIRST_SYNC_TIME, 1).otherwise(2)
    summary_documents = documents.sync_summaries(workspace).rows
    return summary_documents.withColumn("sync_run", sync_run).drop(
        "origin", "synced_at"
    )


def league_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each league with its match dates and latest kickoff."""
    return pages.league_calendar(_read_match_listing(Workspace.scratch(spark, sf_dir)))


def league_front_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each league's front page: the match documents for its latest match date."""
    workspace = Workspace.scratch(spark, sf_dir)
    leagues = build_league_dimension(workspace.input("league_feed"))
    match_documents = documents.sync_match_documents(workspace, leagues).rows
    by_league = _read_match_listing(workspace).groupBy("league_id")
    latest_dates = materialize(by_league.agg(F.max("match_date").alias("match_date")))
    return pages.batch_get_league_day_documents(match_documents, latest_dates).drop(
        "match_week", "synced_at"
    )


def league_day_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the results page for every league and date."""
    workspace = Workspace.scratch(spark, sf_dir)
    return pages.league_day_pages(
        _read_match_listing(workspace), workspace.landed(ARTICLE_FOLDER)
    )


def _read_match_listing(workspace: Workspace) -> DataFrame:
    leagues = build_league_dimension(workspace.input("league_feed"))
    return pages.build_match_listing(
        read_matches(workspace), workspace.read(TEAMS), leagues
    )
