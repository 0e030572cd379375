"""Parse stored stadium coordinates and geocode new stadiums."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, format_string, lit, nullif, when

from touchline.functions.columns import lookup
from touchline.functions.geo import is_point, has_valid_coordinates, parse_point
from touchline.functions.text import text_or_default
from touchline.leagues.rules import COUNTRIES
from touchline.operators.joins import lookup_first_match
from touchline.operators.keyed import get_earliest_per_key

# Stadium geocoding query templates, in the order they are tried.
GEOCODE_QUERY_TEMPLATES = (
    "{team} {venue} {country}",
    "{venue} Football Stadium, {team}, {country}",
    "{team} Football Stadium, {venue}, {country}",
    "{venue} Soccer Ground, {team}, {country}",
    "{team} Home Stadium {venue}, {country}",
    "{team} Stadium {venue}, {country}",
    "{team}, {venue} Stadium, {country}",
    "{venue}, {team} Football Club, {country}",
)


def parse_stadium_coordinates(teams: DataFrame) -> DataFrame:
    """Parse team addresses into coordinates; `point_state` is `ok`, `missing` or `malformed`."""
    point_state = (
        when(text_or_default("address") == "", "missing")
        .when(is_point("address"), "ok")
        .otherwise("malformed")
    )
    return teams.withColumn("place", parse_point("address")).select(
        col("id").alias("team_id"),
        point_state.alias("point_state"),
        "place.*",
        has_valid_coordinates("place").alias("in_range"),
    )


def geocode_stadiums(teams: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return the first successful query (`attempt`) and its top-ranked `address` per team `id`."""
    rank_order = [col("result_rank").isNull(), "result_rank", "geocode_id"]
    top_results = get_earliest_per_key(geocodes, ["search_text"], rank_order).select(
        "search_text", col("lat_lon").alias("address")
    )
    venue = coalesce(nullif("venue", lit("")), "name")
    format_args = col("name"), venue, lookup(COUNTRIES, "league_code")
    formats = (
        template.format(team="%1$s", venue="%2$s", country="%3$s")
        for template in GEOCODE_QUERY_TEMPLATES
    )
    queries = array(*(format_string(fmt, *format_args) for fmt in formats))
    return lookup_first_match(teams, "id", queries, top_results, "search_text")
