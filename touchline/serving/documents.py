"""Serving documents for matches, league tables and summary articles."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, transform, when

from touchline.discussions.records import (
    DISCUSSIONS,
    THREAD_TEXT_FIELDS,
    threads_by_match,
)
from touchline.functions.columns import has_elements, select_struct_fields
from touchline.functions.geo import parse_point
from touchline.functions.times import start_of_week, to_utc_date
from touchline.leagues.dimensions import LEAGUES, TEAMS
from touchline.matches.processed import read_matches
from touchline.operators.joins import lookup_join
from touchline.operators.keyed import (
    filter_new_keys,
    get_earliest_per_key,
    get_latest_per_key,
)
from touchline.sources.scratch import materialize
from touchline.standings.entries import OVERALL_STANDING_TYPE
from touchline.standings.processed import LEAGUE_TABLES
from touchline.summaries.folder import read_articles, with_origin
from touchline.weather.processed import MATCH_WEATHER
from touchline.workspace import JobResult, TableSpec, Workspace, job

MATCH_DOCUMENTS = TableSpec(
    "serving/matches",
    key=("match_id",),
    partition_by=("match_week",),
    cluster_by=("league.id", "kickoff"),
)
STANDINGS_DOCUMENTS = TableSpec.by_key_range("serving/standings", "competition_id")
SUMMARY_DOCUMENTS = TableSpec("serving/summaries", key=("doc_id",))

# Maps each weather field of a match document to its source column.
SERVED_WEATHER_COLUMNS = {
    "apparent_temperature": "apparent_temperature",
    "temperature": "temperature_2m",
    "precipitation": "precipitation",
    "wind_speed": "windspeed_10m",
    "cloud_cover": "cloudcover",
    "humidity": "relativehumidity_2m",
    "weathercode": "weathercode",
}


def hosts(teams: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return the home team attributes that enrich a match, including the league it is listed in."""
    league_lookup = leagues.select(
        col("id").alias("league_id"), struct("id", "name", "logo").alias("league")
    )
    return lookup_join(teams, league_lookup, "league_id", "left").select(
        col("id").alias("home_team_id"),
        col("logo").alias("home_team_logo"),
        "league",
        "venue",
        parse_point("address").alias("location"),
    )


def match_documents(
    matches: DataFrame,
    weather: DataFrame,
    discussions: DataFrame,
    teams: DataFrame,
    leagues: DataFrame,
) -> DataFrame:
    """Build one document per match, using left joins so missing data yields null fields.

    The dimensions are joined first so that the wide thread arrays are shuffled only once.
    """
    away_teams = teams.select(
        col("id").alias("away_team_id"), col("logo").alias("away_team_logo")
    )
    weather_struct = struct(
        *(col(column).alias(name) for name, column in SERVED_WEATHER_COLUMNS.items())
    )
    threads_without_text = transform(
        "threads", lambda thread: thread.dropFields(*THREAD_TEXT_FIELDS)
    )
    threads = threads_by_match(discussions).withColumn("threads", threads_without_text)
    return (
        matches.join(away_teams, "away_team_id", "left")
        .join(hosts(teams, leagues), "home_team_id", "left")
        .join(
            weather.select("match_id", *SERVED_WEATHER_COLUMNS.values()),
            "match_id",
            "left",
        )
        .join(threads, "match_id", "left")
        .select(
            "match_id",
            "kickoff",
            "status",
            "home_team",
            "home_team_id",
            "away_team",
            "away_team_id",
            "home_team_logo",
            "away_team_logo",
            col("home_goals").alias("home_score"),
            col("away_goals").alias("away_score"),
            select_struct_fields("league", "id", "name", "logo").alias("league"),
            weather_struct.alias("weather"),
            "venue",
            select_struct_fields("location", "lat", "lon").alias("location"),
            when(has_elements("threads"), col("threads")).alias("threads"),
        )
    )


def standings_documents(league_tables: DataFrame) -> DataFrame:
    """Return each competition's overall table for its latest fetch date, if that date has one.

    The latest dates are computed without reading `standings`, so older tables are never shuffled.
    """
    latest_dates = league_tables.groupBy("competition_id").agg(
        F.max("fetch_date").alias("fetch_date")
    )
    overall_tables = league_tables.filter(col("standing_type") == OVERALL_STANDING_TYPE)
    latest_tables = overall_tables.join(
        materialize(latest_dates), ["competition_id", "fetch_date"], "semi"
    )
    standings_without_form = transform(
        "standings", lambda entry: entry.dropFields("form")
    )
    return get_latest_per_key(latest_tables, ["competition_id"], ["season_id"]).select(
        "competition_id",
        "fetch_date",
        "season_id",
        "current_matchday",
        standings_without_form.alias("league_table"),
    )


def upsert_match_documents(
    workspace: Workspace,
    matches: DataFrame,
    weather: DataFrame,
    leagues: DataFrame | None = None,
) -> JobResult:
    """Upsert documents for the given matches. If set, `leagues` overrides the league dimension."""
    documents = match_documents(
        matches,
        weather,
        workspace.read(DISCUSSIONS),
        workspace.read(TEAMS),
        workspace.read(LEAGUES) if leagues is None else leagues,
    )
    documents_with_week = documents.withColumn(
        "match_week", start_of_week(to_utc_date("kickoff"))
    )
    return _upsert(workspace, MATCH_DOCUMENTS, documents_with_week)


@job
def sync_match_documents(
    workspace: Workspace, leagues: DataFrame | None = None
) -> JobResult:
    """Upsert a document for every processed match; see `upsert_match_documents`."""
    return upsert_match_documents(
        workspace, read_matches(workspace), workspace.read(MATCH_WEATHER), leagues
    )


@job
def sync_standings_documents(workspace: Workspace) -> JobResult:
    """Upsert the current overall table of every competition that has one."""
    documents = standings_documents(workspace.read(LEAGUE_TABLES))
    return _upsert(workspace, STANDINGS_DOCUMENTS, documents)


@job
def sync_summaries(
    workspace: Workspace, modified_before: datetime | None = None
) -> JobResult:
    """Append new articles to the serving table, keeping the first by path for duplicate names."""
    table = workspace.table(SUMMARY_DOCUMENTS)
    files = read_articles(workspace)
    if modified_before:
        files = files.filter(col("modified_at") < modified_before)
    articles = files.select(
        col("file_key").alias("doc_id"), "file_path", col("file_text").alias("article")
    )
    if table.exists():
        articles = filter_new_keys(articles, table.read(), ["doc_id"])
    new_articles = with_origin(
        get_earliest_per_key(articles, ["doc_id"], ["file_path"]), workspace
    )
    inserted_count = table.append(
        new_articles.withColumn("synced_at", lit(workspace.now))
    )
    return JobResult(table.read(), {"inserted": inserted_count})


def _upsert(workspace: Workspace, spec: TableSpec, documents: DataFrame) -> JobResult:
    table = workspace.table(spec)
    synced_count = table.upsert(documents.withColumn("synced_at", lit(workspace.now)))
    return JobResult(table.read(), {"synced": synced_count})
