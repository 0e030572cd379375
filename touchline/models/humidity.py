"""Regression model for imputing missing relative humidity instead of filling with zero."""

from datetime import datetime

from pyspark.ml import Model
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, lit, when

from touchline.functions.numbers import clamp
from touchline.models import training
from touchline.operators.frames import measure
from touchline.sources.scratch import materialize_with_metrics
from touchline.weather.readings import explode_hourly_readings
from touchline.weather.store import WEATHER_STORE
from touchline.workspace import JobResult, Workspace, job

NAME = "humidity"

# Coefficients of the Magnus formula for vapour pressure (Alduchov and Eskridge, 1996).
MAGNUS_SLOPE = 17.625
MAGNUS_OFFSET = 243.04

_FEATURES = (
    "physical",
    "temperature",
    "spread",
    "spread_squared",
    "spread_by_temperature",
)


def get_valid_readings(documents: DataFrame) -> DataFrame:
    """Return readings with a time, temperature and dew point; `observed` humidity may be null."""
    required_cols = ["temperature_2m", "dewpoint_2m"]
    readings = explode_hourly_readings(
        documents, measures=[*required_cols, "relativehumidity_2m"]
    )
    valid_readings = readings.dropna(subset=["reading_time", *required_cols])
    return valid_readings.withColumnRenamed("relativehumidity_2m", "observed")


def add_humidity_features(readings: DataFrame) -> DataFrame:
    """Add feature columns; `physical` is the humidity derived from temperature and dew point.

    Inputs are clamped to realistic ranges; `plausible` flags rows that needed no clamping.
    """
    temperature = col("temperature")
    spread = col("spread")
    raw_spread = col("temperature_2m") - col("dewpoint_2m")
    return (
        readings.withColumn("temperature", clamp("temperature_2m", -60.0, 60.0))
        .withColumn("spread", clamp(raw_spread, -1.0, 40.0))
        .withColumns(
            {
                "physical": 100
                * exp(
                    _magnus_exponent(temperature - spread)
                    - _magnus_exponent(temperature)
                ),
                "spread_squared": spread * spread,
                "spread_by_temperature": spread * temperature,
                "plausible": (temperature == col("temperature_2m"))
                & (spread == raw_spread),
            }
        )
    )


def estimate_humidity(model: Model, features: DataFrame) -> DataFrame:
    """Return each reading's `observed` humidity and the model's `estimate`, clamped to 0-100."""
    estimate = clamp(col("physical") + col("prediction"), 0.0, 100.0).alias("estimate")
    predictions = model.transform(_assemble_features(features))
    return predictions.select("match_id", "hour_index", "observed", estimate)


@job
def train_humidity_model(
    workspace: Workspace, cutoff: datetime = training.CUTOFF
) -> JobResult:
    """Train on readings before the cutoff, then estimate missing values and all later readings.

    A single-pass least-squares fit models the residual between the weather service's humidity and
    the Magnus formula.
    """
    observed = col("observed")
    is_training = (col("reading_time") < cutoff) & observed.isNotNull()
    readings, train_stats = materialize_with_metrics(
        get_valid_readings(workspace.read(WEATHER_STORE)),
        mean=avg(when(is_training, observed)),
    )
    features = add_humidity_features(readings)
    valid_features = features.filter(
        is_training & col("plausible") & observed.between(0, 100)
    )
    train_df = valid_features.withColumn("label", observed - col("physical"))
    train_df = training.with_prior(
        train_df, [-1.0, 1.0], **dict.fromkeys(_FEATURES, lit(0.0))
    )
    regression = LinearRegression(solver="normal", regParam=1e-4)
    model = training.save_model(
        workspace, NAME, regression.fit(_assemble_features(train_df))
    )

    estimates = estimate_humidity(model, features.filter(~is_training))
    metrics = measure(
        estimates,
        mean_error=avg(F.abs(observed - col("estimate"))),
        baseline=avg(F.abs(observed - train_stats["mean"])),
    )
    return JobResult(estimates, metrics)


def _assemble_features(df: DataFrame) -> DataFrame:
    return training.with_features(df, _FEATURES)


def _magnus_exponent(celsius: Column) -> Column:
    return MAGNUS_SLOPE * celsius / (MAGNUS_OFFSET + celsius)
