"""Entry points for running weather queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.leagues.dimensions import TEAMS
from touchline.matches.processed import read_matches
from touchline.weather import conditions, processed, readings, store
from touchline.workspace import Workspace


def weather_worklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return matches missing weather data, with stadium coordinates and age in days."""
    workspace = Workspace.scratch(spark, sf_dir)
    documents = workspace.read(store.WEATHER_STORE)
    return store.find_pending_matches(
        read_matches(workspace), workspace.read(TEAMS), documents, workspace.now
    )


def weather_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest weather data and return the selected service and outcome for each pending match."""
    return store.ingest_weather(Workspace.scratch(spark, sf_dir)).rows


def weather_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the processed weather table: mean conditions for two hours from kickoff."""
    return processed.transform_weather(Workspace.scratch(spark, sf_dir)).rows


def weather_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each stored weather document into one row per hour."""
    return readings.explode_hourly_readings(
        Workspace.scratch(spark, sf_dir).read(store.WEATHER_STORE)
    )


def weather_means_observed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the weather during each match, ignoring missing values."""
    return readings.compute_observed_means(
        processed.read_documents_with_kickoff(Workspace.scratch(spark, sf_dir))
    )


def weather_conditions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each match's weather code to a sky condition, icon and description."""
    workspace = Workspace.scratch(spark, sf_dir)
    weather = workspace.read(processed.MATCH_WEATHER)
    return conditions.get_match_conditions(read_matches(workspace), weather)


def weather_location_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distance between each weather document's grid point and the stadium."""
    workspace = Workspace.scratch(spark, sf_dir)
    documents = workspace.read(store.WEATHER_STORE)
    return store.compute_location_errors(
        documents, read_matches(workspace), workspace.read(TEAMS)
    )
