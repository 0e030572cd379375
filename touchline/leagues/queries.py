"""League and team query entry points that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.leagues import dimensions, stadiums
from touchline.workspace import Workspace


def league_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the feed and return the league dimension; empty if too many documents are invalid."""
    return dimensions.load_leagues(Workspace.scratch(spark, sf_dir)).rows


def team_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the feed and return the team dimension with each team's merge outcome."""
    return dimensions.load_teams(Workspace.scratch(spark, sf_dir)).rows


def stadium_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse stored team addresses into coordinates, with a validation status for each."""
    return stadiums.parse_stadium_coordinates(
        Workspace.scratch(spark, sf_dir).read(dimensions.TEAMS)
    )


def stadium_geocode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listed team's geocoding result and the query attempt that produced it."""
    workspace = Workspace.scratch(spark, sf_dir)
    teams = dimensions.get_latest_listed_teams(workspace.input("league_feed"))
    geocoded = stadiums.geocode_stadiums(teams, workspace.input("geocodes"))
    return geocoded.withColumnRenamed("id", "team_id")
