"""The weather store: one validated document per match."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_size, col, forall, inline, lit, when

from touchline.functions.columns import any_of, has_elements
from touchline.functions.geo import distance_km, has_valid_coordinates, point
from touchline.functions.numbers import finite
from touchline.functions.times import whole_days_between
from touchline.leagues.dimensions import TEAMS
from touchline.leagues.stadiums import parse_stadium_coordinates
from touchline.matches.processed import read_matches
from touchline.operators.keyed import filter_new_keys, value_count_exprs
from touchline.operators.validation import passes_rules
from touchline.sources.landing import (
    ARCHIVE_FOLDER,
    FORECAST_FOLDER,
    decode_object,
    filter_json_files,
)
from touchline.sources.schemas import HOURLY_SERIES, WEATHER
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.weather.rules import WEATHER_RULES
from touchline.workspace import JobResult, TableSpec, Workspace, job

# Archive data arrives late, so matches up to this many days old use the forecast service.
ARCHIVE_LAG_DAYS = 1
# A weather grid point farther than this from the stadium is considered a location mismatch.
DISTANCE_THRESHOLD_KM = 25

WEATHER_STORE = TableSpec(
    "stores/weather",
    key=("match_id",),
    initial=lambda workspace: workspace.input("weather_docs"),
)


def get_match_venues(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return matches with a known home team, adding stadium coordinates where parseable."""
    stadiums = parse_stadium_coordinates(teams).select(
        col("team_id").alias("home_team_id"), "lat", "lon"
    )
    return matches.join(stadiums, "home_team_id").select(
        "match_id", "kickoff", "home_team_id", "lat", "lon"
    )


def find_pending_matches(
    matches: DataFrame, teams: DataFrame, documents: DataFrame, now: datetime
) -> DataFrame:
    """Return matches missing weather data, with stadium coordinates and age in days."""
    pending = filter_new_keys(
        matches.filter(col("kickoff").isNotNull()), documents, ["match_id"]
    )
    age_days = whole_days_between("kickoff", lit(now))
    return get_match_venues(pending, teams).withColumn("age_days", age_days)


def select_responses(pending: DataFrame, files: DataFrame) -> DataFrame:
    """Return the selected service (`origin`), its document and the `outcome` per pending match."""
    pending_keys = pending.select(col("match_id").cast("string").alias("file_key"))
    for origin, folder in (("archive", ARCHIVE_FOLDER), ("forecast", FORECAST_FOLDER)):
        responses = filter_json_files(files, folder).select(
            "file_key", col("file_text").alias(origin)
        )
        responses = responses.join(pending_keys, "file_key", "semi")
        join_condition = col("match_id").cast("string") == col("file_key")
        pending = pending.join(responses, join_condition, "left").drop("file_key")

    # The archive returns all-null series for dates it has no data for yet.
    archive = col("archive")
    humidity = archive["hourly"]["relativehumidity_2m"]
    is_archive_empty = forall(humidity, lambda value: finite(value).isNull())
    use_forecast = (
        (col("age_days") <= ARCHIVE_LAG_DAYS) | archive.isNull() | is_archive_empty
    )
    origin = when(use_forecast, "forecast").otherwise("archive")
    selected_document = when(col("origin") == "archive", archive).when(
        col("origin") == "forecast", decode_object("forecast", WEATHER)
    )
    has_data = any_of(
        *(has_elements(f"hourly.{name}") for name in ("time", *HOURLY_SERIES))
    )
    outcome = (
        when(col("origin").isNull(), "no_point")
        .when(~has_data, "no_data")
        .when(passes_rules(WEATHER_RULES), "saved")
        .otherwise("invalid")
    )
    return (
        pending.withColumn("archive", decode_object("archive", WEATHER))
        .withColumn("origin", when(col("lat").isNotNull(), origin))
        .select("match_id", "origin", inline(array(selected_document)))
        .withColumn("outcome", outcome)
    )


@job
def ingest_weather(workspace: Workspace) -> JobResult:
    """Store one valid response per match missing weather data, preferring the archive if usable."""
    store = workspace.table(WEATHER_STORE)
    pending = find_pending_matches(
        read_matches(workspace), workspace.read(TEAMS), store.read(), workspace.now
    )
    responses, outcome_counts = materialize_with_metrics(
        select_responses(
            materialize(pending), workspace.landed(ARCHIVE_FOLDER, FORECAST_FOLDER)
        ),
        **value_count_exprs("outcome", ["saved", "invalid", "no_data", "no_point"]),
    )
    is_saved = col("outcome") == "saved"
    store.append(responses.filter(is_saved).select("match_id", *WEATHER.names))
    hour_count = when(is_saved, array_size("hourly.time")).alias("hour_count")
    return JobResult(
        responses.select("match_id", "outcome", "origin", hour_count), outcome_counts
    )


def compute_location_errors(
    documents: DataFrame, matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute the distance between each stored document's grid point and its stadium."""
    grid_point = point("latitude", "longitude")
    stadium_point = point("lat", "lon")
    venues = get_match_venues(matches, teams).filter(
        has_valid_coordinates(stadium_point)
    )
    return (
        documents.filter(has_valid_coordinates(grid_point))
        .join(venues, "match_id")
        .select(
            "match_id",
            "home_team_id",
            distance_km(grid_point, stadium_point).alias("distance_km"),
        )
        .withColumn("is_far", col("distance_km") > DISTANCE_THRESHOLD_KM)
    )
