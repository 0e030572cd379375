"""Hourly readings, and their summary over the time a match is played."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from touchline.functions.numbers import finite, finite_sql, rounded_sql
from touchline.functions.times import parse_hour, is_within_interval
from touchline.matches.processed import MATCH_DURATION
from touchline.operators.series import explode_series
from touchline.sources.schemas import HOURLY_SERIES

MEASURES = tuple(name for name in HOURLY_SERIES if name != "visibility")
MAIN_MEASURES = (
    "temperature_2m",
    "relativehumidity_2m",
    "precipitation",
    "windspeed_10m",
)
SUMMARY_MEASURES = ("temperature_2m", "precipitation", "windspeed_10m", "weathercode")


def explode_hourly_readings(
    documents: DataFrame,
    keep: Sequence[str] = ("match_id",),
    measures: Sequence[str] = MEASURES,
    gaps_as_zero: bool = False,
) -> DataFrame:
    """One row per document and hour: the `keep` columns, `hour_index`, `reading_time`, measures."""
    return (
        explode_series(documents, keep, "hourly", "time", measures, gaps_as_zero)
        .withColumn("time", parse_hour("time"))
        .withColumnsRenamed({"position": "hour_index", "time": "reading_time"})
    )


def with_kickoff(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Documents of matches with a known kickoff. Joining before unpacking moves fewer rows."""
    kickoffs = matches.filter("kickoff IS NOT NULL").select("match_id", "kickoff")
    return documents.join(kickoffs, "match_id")


def compute_in_play_means(
    timed_documents: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """The mean of each measure while the match is played, a gap in a series counting as 0."""
    keep = ["match_id", "latitude", "longitude", "kickoff"]
    return _aggregate_in_play(
        explode_hourly_readings(timed_documents, keep, measures, gaps_as_zero=True),
        f"{rounded_sql(finite_sql('first(latitude)'), 2)} AS lat",
        f"{rounded_sql(finite_sql('first(longitude)'), 2)} AS lon",
        *map(_mean_sql, measures),
        # As a key, the kickoff lets a filter on dates through to the matches.
        keys=("match_id", "kickoff"),
    ).select("match_id", "lat", "lon", "kickoff", *measures)


def compute_pooled_means(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """`playing_means` where ids repeat: one row per match, kickoff and unrounded grid point."""
    keys = ["match_id", "latitude", "longitude", "kickoff"]
    placed = documents.withColumns(
        {name: finite(name) for name in ("latitude", "longitude")}
    )
    timed = with_kickoff(placed, matches.select("match_id", "kickoff").distinct())
    readings = explode_hourly_readings(timed, keys, gaps_as_zero=True)
    return _aggregate_in_play(
        readings, *map(_mean_sql, MEASURES), keys=keys
    ).selectExpr(
        "match_id",
        f"{rounded_sql('latitude', 2)} AS lat",
        f"{rounded_sql('longitude', 2)} AS lon",
        "kickoff",
        *MEASURES,
    )


def compute_observed_means(timed_documents: DataFrame) -> DataFrame:
    """Like `playing_means` without its two biases: gaps are left out, and codes are not averaged.

    The weather code is the most frequent one; of several, the highest, which is the more severe.
    """
    missing = " + ".join(f"count_if({name} IS NULL)" for name in MAIN_MEASURES)
    return _aggregate_in_play(
        explode_hourly_readings(
            timed_documents, ["match_id", "kickoff"], [*MAIN_MEASURES, "weathercode"]
        ),
        "int(count(*)) AS readings",
        f"int({missing}) AS missing_values",
        *map(_mean_sql, MAIN_MEASURES),
        # `mode` settles ties by the lowest value, and flipping all bits reverses the order.
        "~mode(~weathercode, true) AS weathercode",
    )


def _mean_sql(measure: str) -> str:
    if measure == "weathercode":
        return (
            f"try_cast({rounded_sql('avg(weathercode)', 0)} AS BIGINT) AS weathercode"
        )
    return f"{rounded_sql(f'avg({measure})', 2)} AS {measure}"


def _aggregate_in_play(
    readings: DataFrame, *aggregates: str, keys: Sequence[str] = ("match_id",)
) -> DataFrame:
    playing = readings.filter(
        is_within_interval("reading_time", "kickoff", MATCH_DURATION)
    )
    return playing.groupBy(*keys).agg(*map(expr, aggregates))
