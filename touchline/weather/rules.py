"""Validation rules for weather documents."""

from touchline.functions.numbers import finite_sql
from touchline.operators.field_rules import (
    min_value_rule,
    child_patterns,
    between,
    required,
)
from touchline.operators.validation import Rules, missing


def _any_reading_sql(condition: str, *series_names: str) -> str:
    predicates = (
        f"exists(hourly.{name}, x -> {finite_sql('x')} {condition})"
        for name in series_names
    )
    return " OR ".join(predicates)


# All elements are validated, even past the end of `hourly.time`. Gaps in a series are allowed.
WEATHER_RULES: Rules = {
    "required": f"""
        {missing(finite_sql("latitude"), finite_sql("longitude"))}
        OR {missing("hourly.time", "hourly.temperature_2m")}
        OR exists(hourly.time, x -> x IS NULL)""",
    "latitude": f"{finite_sql('latitude')} NOT BETWEEN -90 AND 90",
    "longitude": f"{finite_sql('longitude')} NOT BETWEEN -180 AND 180",
    "temperature": _any_reading_sql("NOT BETWEEN -60 AND 60", "temperature_2m"),
    "precipitation": _any_reading_sql("< 0", "precipitation", "rain", "snowfall"),
    "wind": _any_reading_sql("< 0", "windspeed_10m", "windgusts_10m"),
}

# Field-level equivalents of the rules above, for validating raw files.
WEATHER_FIELD_RULES = (
    required("latitude", "longitude", "hourly"),
    required(*child_patterns("hourly", "time", "time[]", "temperature_2m")),
    between("latitude", -90, 90, "latitude"),
    between("longitude", -180, 180, "longitude"),
    between("temperature", -60, 60, "hourly.temperature_2m[]"),
    min_value_rule(
        "precipitation",
        0,
        *child_patterns("hourly", "precipitation[]", "rain[]", "snowfall[]"),
    ),
    min_value_rule(
        "wind", 0, *child_patterns("hourly", "windspeed_10m[]", "windgusts_10m[]")
    ),
)
