"""Team form and position history from the published overall standings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lag,
    max_by,
    min_by,
    posexplode,
    struct,
    try_subtract,
)

from touchline.functions.columns import fields
from touchline.operators.joins import asof_join
from touchline.operators.keyed import get_earliest_per_key
from touchline.standings.entries import explode_overall_entries

TEAM_SEASON_KEY = ("competition_id", "season_id", "team_id")


def explode_match_sides(matches: DataFrame) -> DataFrame:
    """Explode each match into a home row and an away row, with `team_id` and `at_home`."""
    teams = posexplode(array("home_team_id", "away_team_id")).alias("side", "team_id")
    return matches.select("match_id", "match_date", teams).select(
        "match_id", "match_date", "team_id", (col("side") == 0).alias("at_home")
    )


def join_latest_standings(
    sides: DataFrame, documents: DataFrame, *columns: str
) -> DataFrame:
    """As-of join `columns` from each team's latest entry before match day, in any competition."""
    tie_breakers = ["competition_id", "place"]
    entries = explode_overall_entries(documents).select(
        "team_id", "fetch_date", *tie_breakers, *columns
    )
    return asof_join(
        sides, entries, ["team_id"], "match_date", "fetch_date", tie_breakers
    ).drop(*tie_breakers)


def pivot_match_sides(sides: DataFrame, *columns: str) -> DataFrame:
    """Pivot `explode_match_sides` output to one row per match, with `home` and `away` structs."""
    values = struct(*columns)
    return sides.groupBy("match_id").agg(
        max_by(values, "at_home").alias("home"), min_by(values, "at_home").alias("away")
    )


def get_pre_match_form(matches: DataFrame, documents: DataFrame) -> DataFrame:
    """Return both teams' latest published form and position before each match day."""
    sides = join_latest_standings(
        explode_match_sides(matches), documents, "form", "position"
    )
    return pivot_match_sides(sides, "form", "position", "fetch_date").select(
        "match_id",
        *fields(
            "home",
            home_form="form",
            home_position="position",
            home_form_date="fetch_date",
        ),
        *fields(
            "away",
            away_form="form",
            away_position="position",
            away_form_date="fetch_date",
        ),
    )


def position_moves(documents: DataFrame) -> DataFrame:
    """Compute places gained since the season's previous standings and the best position to date."""
    entries = explode_overall_entries(documents).select(
        *TEAM_SEASON_KEY, "fetch_date", "place", "position"
    )
    valid_entries = entries.dropna(subset=["season_id", "position"])
    # Window partitions stay small because each has only one row per date.
    season_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("fetch_date")
    return get_earliest_per_key(
        valid_entries, [*TEAM_SEASON_KEY, "fetch_date"], ["place"]
    ).select(
        "competition_id",
        "fetch_date",
        "team_id",
        "season_id",
        col("position").alias("table_position"),
        lag("fetch_date").over(season_window).alias("previous_date"),
        try_subtract(lag("position").over(season_window), "position").alias(
            "places_gained"
        ),
        F.min("position").over(season_window).alias("best_position"),
    )
