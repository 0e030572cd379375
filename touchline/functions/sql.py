"""Shared expression builders for the `sql` modules.

Each package's `sql` module defines DuckDB reference queries over views named after the input
tables. The tests compare the Spark results against these queries. Timestamps are UTC.
"""

NOW = "TIMESTAMP '2025-04-13 23:00:00'"
TODAY = "DATE '2025-04-13'"
SPACE = r"[\t-\r\x{85}\p{Z}]"

_DATE = r"\d{4}-\d\d-\d\d"
_MINUTE = rf"{_DATE}T([01]\d|2[0-3]):[0-5]\d"


def parse_timestamp(text: str) -> str:
    return _try_parse_timestamp(text, rf"{_MINUTE}:[0-5]\dZ", "%Y-%m-%dT%H:%M:%SZ")


def parse_hour(text: str) -> str:
    return _try_parse_timestamp(text, _MINUTE, "%Y-%m-%dT%H:%M")


def day(text: str) -> str:
    return f"{_try_parse_timestamp(text, _DATE, '%Y-%m-%d')}::DATE"


def from_epoch(seconds: str) -> str:
    in_range = f"{seconds} BETWEEN -62135596800 AND 253402300799"
    return f"make_timestamp((CASE WHEN {in_range} THEN {seconds} END) * 1000000)"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def finite_or_null(number: str) -> str:
    return f"(CASE WHEN isfinite({number}::DOUBLE) THEN {number} END)"


def round_half_up(number: str, decimals: int) -> str:
    """Build SQL that rounds half away from zero using decimal arithmetic."""
    return f"round(({number})::DECIMAL(38, 9), {decimals})::DOUBLE"


def digits(text: str) -> str:
    return (
        rf"(CASE WHEN regexp_full_match({text}, '\d{{1,18}}') THEN {text}::BIGINT END)"
    )


def array_exists(array: str, condition: str) -> str:
    """Build SQL that checks whether any element `x` of an array satisfies the condition."""
    return f"len(list_filter({array}, lambda x: {condition})) > 0"


def failed_rules(**conditions: str) -> str:
    """Build SQL that returns the sorted names of the rules whose failure condition is true."""
    cases = ", ".join(
        f"CASE WHEN {cond} THEN '{name}' END" for name, cond in conditions.items()
    )
    return f"list_sort(list_filter([{cases}], lambda rule: rule IS NOT NULL))"


def _try_parse_timestamp(text: str, pattern: str, time_format: str) -> str:
    is_well_formed = f"regexp_full_match({text}, '{pattern}') AND {text} >= '0001'"
    return (
        f"(CASE WHEN {is_well_formed} THEN try_strptime({text}, '{time_format}') END)"
    )
