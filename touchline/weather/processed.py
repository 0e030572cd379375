"""The processed weather table: one row of mean conditions per match."""

from dataclasses import replace

from pyspark.sql import DataFrame

from touchline.functions.times import to_utc_date
from touchline.matches.processed import read_matches
from touchline.weather.readings import compute_in_play_means, with_kickoff
from touchline.weather.store import WEATHER_STORE
from touchline.workspace import (
    Dates,
    JobResult,
    TableSpec,
    Workspace,
    job,
    rebuild_table,
)


def read_documents_with_kickoff(workspace: Workspace) -> DataFrame:
    """Read the stored weather documents and add each match's kickoff time."""
    return with_kickoff(workspace.read(WEATHER_STORE), read_matches(workspace))


def build_match_weather(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Build the processed weather rows for the given matches."""
    means = compute_in_play_means(with_kickoff(documents, matches))
    return means.withColumn("match_date", to_utc_date("kickoff"))


MATCH_WEATHER = TableSpec(
    "processed/weather",
    key=("match_id",),
    partition_by=("match_date",),
    initial=lambda workspace: build_match_weather(
        workspace.read(WEATHER_STORE), read_matches(workspace)
    ),
)


@job
def transform_weather(workspace: Workspace, dates: Dates = None) -> JobResult:
    """Rebuild the processed weather table from the store, optionally only for the given dates."""
    result = rebuild_table(workspace, MATCH_WEATHER, dates)
    return replace(result, rows=result.rows.drop("match_date"))
