"""The processed match table and its shared views for downstream jobs."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from touchline.functions.times import parse_instant, to_utc_date
from touchline.matches.store import MATCH_STORE
from touchline.workspace import (
    Dates,
    JobResult,
    TableSpec,
    Workspace,
    job,
    rebuild_table,
)

# Assumed match duration, measured from kickoff.
MATCH_DURATION = timedelta(hours=2)

MATCHES = TableSpec(
    "processed/matches",
    partition_by=("match_date",),
    initial=lambda workspace: process_matches(workspace.read(MATCH_STORE)),
)

# The referees array, with null nationalities replaced by the string `None`.
NAMED_REFEREES = """
    transform(referees, referee -> named_struct(
        'id', referee.id, 'name', referee.name, 'type', referee.type,
        'nationality', coalesce(referee.nationality, 'None')))"""


def process_matches(documents: DataFrame) -> DataFrame:
    """Parse timestamps, prune unused struct fields and rename goals to `home_team`/`away_team`."""
    period_scores_sql = ", ".join(
        f"struct(score.{period}.home AS home_team, score.{period}.away AS away_team) AS {period}"
        for period in ("full_time", "half_time")
    )
    timestamps = {name: parse_instant(name) for name in ("utc_date", "last_updated")}
    return (
        documents.withColumns(timestamps)
        .withColumn("match_date", to_utc_date("utc_date"))
        .selectExpr(
            "id",
            "utc_date",
            "match_date",
            "status",
            "matchday",
            "stage",
            "last_updated",
            "struct(home_team.id, home_team.name) AS home_team",
            "struct(away_team.id, away_team.name) AS away_team",
            "struct(competition.id, competition.name) AS competition",
            f"struct(score.winner, score.duration, {period_scores_sql}) AS score",
            f"coalesce({NAMED_REFEREES}, array()) AS referees",
        )
    )


def flatten_matches(matches: DataFrame) -> DataFrame:
    """Flatten processed matches into top-level columns for joins."""
    return matches.selectExpr(
        "id AS match_id",
        "utc_date AS kickoff",
        "match_date",
        "status",
        "matchday",
        "stage",
        "competition.id AS competition_id",
        "competition.name AS competition",
        "home_team.id AS home_team_id",
        "home_team.name AS home_team",
        "away_team.id AS away_team_id",
        "away_team.name AS away_team",
        "score.full_time.home_team AS home_goals",
        "score.full_time.away_team AS away_goals",
    )


def read_matches(workspace: Workspace) -> DataFrame:
    """Read and flatten the processed table. Downstream `matches` parameters expect this schema."""
    return flatten_matches(workspace.read(MATCHES))


def kicked_off_since(start: datetime) -> Column:
    """Build a filter for kickoffs at or after `start`, using `match_date` for partition pruning."""
    return (col("kickoff") >= start) & (
        col("match_date") >= start.astimezone(UTC).date()
    )


@job
def transform_matches(workspace: Workspace, dates: Dates = None) -> JobResult:
    """Rebuild the processed match table from the store, optionally only for the given dates."""
    return rebuild_table(workspace, MATCHES, dates)
