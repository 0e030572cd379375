"""Typical weather ranges and the effect of weather on match results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, month, percentile_approx, when

from touchline.functions.times import to_utc_date
from touchline.weather.readings import explode_hourly_readings

COLD_THRESHOLD = 5
WARM_THRESHOLD = 20

RANGE_MEASURES = ("temperature_2m", "windspeed_10m", "precipitation")
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def aggregate_goals_by_weather(
    results: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate goals and home wins by competition, temperature band and wet or dry conditions."""
    temperature = col("temperature_2m")
    band = when(temperature < COLD_THRESHOLD, "cold").when(
        temperature >= WARM_THRESHOLD, "warm"
    )
    home_goals = col("home_goals").cast("bigint")
    away_goals = col("away_goals")
    return (
        results.join(
            observations.dropna(subset=["temperature_2m", "precipitation"]), "match_id"
        )
        .groupBy(
            "competition_id",
            band.otherwise("mild").alias("temperature_band"),
            (col("precipitation") > 0).alias("is_wet"),
        )
        .agg(
            count("*").alias("match_count"),
            avg(home_goals + away_goals).alias("mean_goals"),
            avg((home_goals > away_goals).cast("int")).alias("home_win_share"),
        )
    )


def estimate_weather_quantiles(
    weather_documents: DataFrame, match_documents: DataFrame
) -> DataFrame:
    """Compute approximate quantiles of hourly readings by country, calendar month and measure.

    Each task builds mergeable sketches, so a group's raw values are never shuffled to one task.
    """
    areas = match_documents.selectExpr("id AS match_id", "area.name AS area_name")
    weather_with_area = weather_documents.join(areas.dropna(), "match_id")
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        explode_hourly_readings(weather_with_area, ["area_name"], RANGE_MEASURES)
        .withColumn("month_number", month(to_utc_date("reading_time")))
        .unpivot(
            ["area_name", "month_number"], list(RANGE_MEASURES), "measure", "value"
        )
        .dropna()
        .groupBy("area_name", "month_number", "measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )
