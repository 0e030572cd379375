"""Precomputed pages for browsing results by league and date."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    sort_array,
)

from touchline.functions.columns import ColumnOrName, collect_sorted, to_column, fields
from touchline.functions.text import scoreline, text_or_default, without_accents
from touchline.functions.times import start_of_week, to_utc_date
from touchline.leagues.dimensions import LEAGUES, TEAMS
from touchline.matches.processed import read_matches
from touchline.operators.frames import measure
from touchline.serving.documents import hosts
from touchline.sources.landing import filter_article_files
from touchline.summaries.folder import read_articles
from touchline.workspace import JobResult, TableSpec, Workspace, job

CALENDARS = TableSpec("serving/league_calendars")
PAGES = TableSpec("serving/league_day_pages")


def build_match_listing(
    matches: DataFrame, teams: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Join matches that have a kickoff to the home team's league (`league_id`, `name`, `logo`)."""
    league_columns = fields("league", "name", "logo", league_id="id")
    team_leagues = (
        hosts(teams, leagues)
        .filter("league IS NOT NULL")
        .select("home_team_id", *league_columns)
    )
    return matches.filter(col("kickoff").isNotNull()).join(team_leagues, "home_team_id")


def league_calendar(match_listing: DataFrame) -> DataFrame:
    """Return each league's match count, match dates and latest kickoff."""
    return match_listing.groupBy("league_id", "name", "logo").agg(
        count("*").alias("match_count"),
        sort_array(collect_set("match_date")).alias("match_dates"),
        F.max("kickoff").alias("latest_kickoff"),
    )


def summary_key(match_date: ColumnOrName, league_name: ColumnOrName) -> Column:
    """Build the join key between a page and its article, such as `2024-03-09_Liga Aurea`."""
    return concat(
        to_column(match_date).cast("string"), lit("_"), without_accents(league_name)
    )


def league_day_pages(match_listing: DataFrame, files: DataFrame) -> DataFrame:
    """Build one page per league and date, with its results sorted by kickoff and article key."""
    score = scoreline("home_goals", "away_goals", separator=":", missing="-")
    result_text = concat_ws(
        " ", text_or_default("home_team"), score, text_or_default("away_team")
    )
    article_keys = (
        filter_article_files(files)
        .select(col("file_key").alias("summary_key"))
        .distinct()
    )
    return (
        match_listing.groupBy("league_id", "name", "match_date")
        .agg(collect_sorted(result_text, "kickoff", "match_id").alias("results"))
        .withColumn("summary_key", summary_key("match_date", "name"))
        .join(article_keys.withColumn("found", lit(True)), "summary_key", "left")
        .withColumn("has_summary", col("found").isNotNull())
        .select("league_id", "match_date", "results", "summary_key", "has_summary")
    )


@job
def sync_pages(workspace: Workspace) -> JobResult:
    """Overwrite the serving tables for league calendars and results pages."""
    match_listing = build_match_listing(
        read_matches(workspace), workspace.read(TEAMS), workspace.read(LEAGUES)
    )
    # Sort so that a lookup by league and date can skip nearly all row groups.
    pages = league_day_pages(match_listing, read_articles(workspace)).sort(
        "league_id", "match_date"
    )
    counts = {
        "leagues": workspace.table(CALENDARS).replace(league_calendar(match_listing)),
        "pages": workspace.table(PAGES).replace(pages),
    }
    return JobResult(workspace.read(PAGES), counts)


def get_league_day_page(
    pages: DataFrame, league_id: int, match_date: date
) -> DataFrame:
    """Return the page for a league and date, if there is one."""
    return pages.filter(
        (col("league_id") == league_id) & (col("match_date") == match_date)
    )


def get_league_day_documents(
    match_documents: DataFrame, league_id: int, match_date: date
) -> DataFrame:
    """Return the match documents for a league and date.

    Partition pruning limits the scan to that week, and column statistics skip the Parquet pages
    that cannot contain the league.
    """
    day_start = datetime.combine(match_date, time(), UTC)
    week_filter = col("match_week") == start_of_week(lit(match_date))
    day_filter = (col("kickoff") >= day_start) & (
        col("kickoff") < day_start + timedelta(days=1)
    )
    return match_documents.filter(
        week_filter & day_filter & (col("league.id") == league_id)
    )


def batch_get_league_day_documents(
    match_documents: DataFrame, requests: DataFrame
) -> DataFrame:
    """Batch version of `get_league_day_documents` for rows of `league_id` and `match_date`.

    The requested weeks (a set bounded by the calendar) and the league ID range are pushed down to
    the scan.
    """
    weeks = collect_set(start_of_week("match_date").cast("string"))
    bounds = measure(
        requests, weeks=weeks, lowest=F.min("league_id"), highest=F.max("league_id")
    )
    candidates = match_documents.filter(
        col("match_week").cast("string").isin(bounds["weeks"])
        & col("league.id").between(bounds["lowest"], bounds["highest"])
    )
    join_condition = expr("league.id = league_id") & (
        to_utc_date("kickoff") == col("match_date")
    )
    return candidates.join(
        requests.select("league_id", "match_date"), join_condition, "semi"
    )


def get_match_document(match_documents: DataFrame, match_id: int) -> DataFrame:
    """Return the document for a match. Bloom filters skip row groups that do not contain it."""
    return match_documents.filter(col("match_id") == match_id)
