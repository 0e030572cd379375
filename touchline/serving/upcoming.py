"""Serving document for today's or tomorrow's fixtures, built directly from the feed."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from touchline.functions.columns import fields
from touchline.functions.times import parse_instant, to_utc_date
from touchline.operators.frames import create_single_row_df
from touchline.operators.keyed import get_latest_per_key
from touchline.sources.schemas import FETCH_ORDER
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.workspace import JobResult, TableSpec, Workspace, job

DAYS_AHEAD = {"today": 0, "tomorrow": 1}

UPCOMING_DOCUMENTS = TableSpec(
    "serving/upcoming", partition_by=("date", "part"), gather=False
)


def get_fixtures_for_date(
    feed: DataFrame, day: date, competitions: Sequence[int] | None = None
) -> DataFrame:
    """Return the matches whose latest feed record, valid or not, has a kickoff on `day`."""
    # Only matches that were ever scheduled for this date need to be deduplicated.
    candidate_ids = (
        feed.filter(col("utc_date").startswith(day.isoformat())).select("id").distinct()
    )
    candidate_records = feed.join(materialize(candidate_ids), "id", "semi").select(
        col("id").alias("match_id"),
        parse_instant("utc_date").alias("kickoff"),
        "status",
        *fields("home_team", home_team="name", home_team_crest="crest"),
        *fields("away_team", away_team="name", away_team_crest="crest"),
        *fields("competition", competition_id="id", competition_name="name"),
        *fields("competition", competition_emblem="emblem"),
        *fields("area", area_name="name", area_flag="flag"),
        *FETCH_ORDER,
    )
    latest_records = get_latest_per_key(
        candidate_records, ["match_id"], FETCH_ORDER
    ).drop(*FETCH_ORDER)
    if competitions is not None:
        latest_records = latest_records.filter(
            col("competition_id").isin(list(competitions))
        )
    return latest_records.filter(to_utc_date("kickoff") == day)


@job
def sync_upcoming_matches(
    workspace: Workspace,
    day: str = "tomorrow",
    competitions: Sequence[int] | None = None,
) -> JobResult:
    """Overwrite the upcoming fixtures table with one document for `today` or `tomorrow`.

    A document is a date partition with two subpartitions. `header` has one row with `match_count`,
    even on a day without matches; `matches` has one row per match, sorted by kickoff.
    """
    if day not in DAYS_AHEAD:
        raise ValueError(f"Unknown day {day!r}; choose from {', '.join(DAYS_AHEAD)}.")
    target_date = workspace.today + timedelta(days=DAYS_AHEAD[day])
    fixtures, counts = materialize_with_metrics(
        get_fixtures_for_date(workspace.input("match_feed"), target_date, competitions),
        synced=count("*"),
    )
    header = create_single_row_df(
        workspace.spark,
        part="header",
        match_count=counts["synced"],
        synced_at=workspace.now,
    )
    document = (
        fixtures.withColumn("part", lit("matches"))
        .unionByName(header, allowMissingColumns=True)
        .withColumn("date", lit(target_date))
        .orderBy("date", "part", "kickoff", "match_id")
    )
    workspace.table(UPCOMING_DOCUMENTS).replace(document)
    return JobResult(fixtures, counts)
