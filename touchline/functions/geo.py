"""Parse `lat,lon` coordinate strings and compute distances between points."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    radians,
    regexp_extract,
    sin,
    sqrt,
    struct,
    when,
)

from touchline.functions.columns import ColumnOrName, to_column
from touchline.functions.numbers import finite
from touchline.functions.text import SPACE

EARTH_RADIUS_KM = 6371.0

_NUMBER = rf"{SPACE}*([+-]?\d+(?:\.\d+)?){SPACE}*"
_POINT = rf"\A{_NUMBER},{_NUMBER}\z"


def is_point(text: ColumnOrName) -> Column:
    """Check whether the text is exactly two decimal numbers separated by a comma."""
    return to_column(text).rlike(_POINT)


def parse_point(text: ColumnOrName) -> Column:
    """Parse text into a struct of `lat` and `lon`; both are null if the text is malformed."""
    lat, lon = (
        regexp_extract(text, _POINT, group).try_cast("double") for group in (1, 2)
    )
    return point(lat, lon)


def point(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Build a struct of `lat` and `lon`, replacing non-finite values with null."""
    return struct(finite(lat).alias("lat"), finite(lon).alias("lon"))


def has_valid_coordinates(location: ColumnOrName) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    location = to_column(location)
    return location["lat"].between(-90, 90) & location["lon"].between(-180, 180)


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the great-circle distance in kilometers using the haversine formula."""
    start, end = to_column(start), to_column(end)
    lat_term, lon_term = (
        sin(radians(end[axis] - start[axis]) / 2) ** 2 for axis in ("lat", "lon")
    )
    haversine = (
        lat_term + cos(radians(start["lat"])) * cos(radians(end["lat"])) * lon_term
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
