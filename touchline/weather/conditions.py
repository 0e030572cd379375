"""Map weather codes to display descriptions and icons."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct, when

from touchline.functions.columns import lookup


class SkyCondition(NamedTuple):
    """A sky condition with its icon, description and corresponding weather codes."""

    name: str
    icon: str
    description: str
    codes: tuple[int, ...]


def _inclusive_range(start: int, end: int) -> range:
    return range(start, end + 1)


# WMO present-weather codes 0 to 99, grouped by sky condition.
SKY_CONDITIONS = (
    SkyCondition("clear", "☀️", "Clear sky", (0,)),
    SkyCondition("mainly_clear", "🌤️", "Mostly clear", (1,)),
    SkyCondition("partly_cloudy", "⛅", "Some cloud", (2,)),
    SkyCondition("overcast", "☁️", "Overcast", (3,)),
    SkyCondition(
        "fog",
        "🌫️",
        "Fog or haze",
        (
            *_inclusive_range(4, 7),
            *_inclusive_range(10, 12),
            28,
            *_inclusive_range(40, 49),
        ),
    ),
    SkyCondition(
        "whirl", "🌪️", "Whirlwind or dust storm", (8, 9, 19, *_inclusive_range(30, 35))
    ),
    SkyCondition("lightning", "⚡", "Distant lightning", (13,)),
    SkyCondition("squall", "💨", "Sudden gusts", (18,)),
    SkyCondition(
        "rain",
        "🌧️",
        "Rain, drizzle or hail",
        (
            *_inclusive_range(14, 16),
            20,
            21,
            24,
            25,
            27,
            *_inclusive_range(50, 67),
            *_inclusive_range(80, 82),
            89,
            90,
        ),
    ),
    SkyCondition(
        "snow",
        "🌨️",
        "Snow or sleet",
        (
            22,
            23,
            26,
            *_inclusive_range(36, 39),
            *_inclusive_range(68, 79),
            *_inclusive_range(83, 88),
        ),
    ),
    SkyCondition(
        "thunderstorm", "⛈️", "Thunderstorm", (17, 29, *_inclusive_range(91, 99))
    ),
)
UNKNOWN_SKY_CONDITION = SkyCondition("unknown", "❓", "Conditions unknown", ())

# More specific descriptions for the codes that forecast models report most often.
WEATHER_CODE_DESCRIPTIONS = {
    45: "Fog",
    48: "Freezing fog",
    51: "Light drizzle",
    53: "Steady drizzle",
    55: "Thick drizzle",
    61: "Light rain",
    63: "Steady rain",
    65: "Heavy rain",
    71: "Light snow",
    73: "Steady snow",
    75: "Heavy snow",
    80: "Light showers",
    81: "Showers",
    82: "Downpours",
    96: "Thunderstorm with hail",
    99: "Thunderstorm with heavy hail",
}


def get_match_conditions(matches: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each match's sky condition, icon and description.

    Missing or unrecognized weather codes map to `unknown`.
    """
    condition_exprs = (
        when(
            expr(f"weathercode IN ({', '.join(map(str, condition.codes))})"),
            _to_condition_struct(condition),
        )
        for condition in SKY_CONDITIONS
    )
    condition_struct = coalesce(
        *condition_exprs, _to_condition_struct(UNKNOWN_SKY_CONDITION)
    )
    return (
        matches.select("match_id")
        .join(weather.select("match_id", "weathercode"), "match_id", "left")
        .select("match_id", "weathercode", condition_struct.alias("shown"))
        .select("match_id", "weathercode", "shown.*")
        .withColumn(
            "description",
            coalesce(lookup(WEATHER_CODE_DESCRIPTIONS, "weathercode"), "description"),
        )
    )


def _to_condition_struct(condition: SkyCondition) -> Column:
    return struct(
        lit(condition.name).alias("sky"),
        lit(condition.icon).alias("icon"),
        lit(condition.description).alias("description"),
    )
