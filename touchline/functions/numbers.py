"""Parsing, rounding and formatting numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

from touchline.functions.columns import ColumnOrName, to_column


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = to_column(number)
    # Spark sorts NaN above infinity, so one comparison covers both.
    return when(F.abs(number.cast("double")) < math.inf, number)


def finite_sql(number: str) -> str:
    """Return the Spark SQL equivalent of `finite`, for validation rules and wide projections."""
    return f"IF(abs(double({number})) < double('inf'), {number}, NULL)"


def parse_id(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 digits, which always fits a BIGINT; return null otherwise."""
    text = to_column(text)
    return when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint"))


def rounded_sql(number: str, decimals: int) -> str:
    """Build a Spark SQL expression that rounds half away from zero.

    Rounding to 10 places first absorbs floating-point error, so a mean such as
    0.014999999999999998 is treated as 0.015.
    """
    return f"round(round({number}, 10), {decimals})"


def plain_decimal(number: ColumnOrName) -> Column:
    """Format a number with at most two decimals as `9.0` or `9.25`, without scientific notation."""
    return call_function("format_number", to_column(number), lit("0.0#"))


def clamp(number: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a number to the range [`lower`, `upper`], preserving nulls."""
    number = to_column(number)
    return when(number < lower, lower).when(number > upper, upper).otherwise(number)
