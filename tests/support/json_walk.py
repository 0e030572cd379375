"""Pure-Python reference for finding validation errors and extra fields in landed JSON files."""

import json
import math
import random
import re
from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from touchline.matches.rules import DURATIONS, STATUSES, WINNERS
from touchline.sources.landing import to_source_schema
from touchline.sources.schemas import DISCUSSION, MATCH, WEATHER
from touchline.standings.store import SOURCE_STANDINGS

ABSENT = object()
JSON_TYPE_NAMES = {
    type(None): "null",
    dict: "object",
    list: "list",
    str: "text",
    bool: "boolean",
}
SCHEMAS = {
    "match_data": to_source_schema(MATCH, True),
    "weather_archive": to_source_schema(WEATHER),
    "weather_forecast": to_source_schema(WEATHER),
    "standings_data": to_source_schema(SOURCE_STANDINGS, True),
    "discussion_data": DISCUSSION,
}

COUNTERS = "playedGames|won|draw|lost|points|goalsFor|goalsAgainst"
REQUIRED = {
    "match": r"|id|utcDate|status|(homeTeam|awayTeam|referees#)(\.id|\.name)?"
    r"|(area|competition)\.(id|name|code)|season\.(id|startDate|endDate)",
    "weather": r"latitude|longitude|hourly(\.time#?|\.temperature_2m)?",
    "standings": r"competition(\.(id|name|code))?|season(\.(id|startDate|endDate))?|area\.(id|name)"
    rf"|standings#?|.*table#?|.*#\.(team(\.id|\.name)?|position|{COUNTERS}|goalDifference)",
}
VALUE_RANGES = {
    "matchday": (r"matchday", 1, math.inf),
    "goals": (r"score\.\w+Time\.\w+", 0, math.inf),
    "latitude": (r"latitude", -90, 90),
    "longitude": (r"longitude", -180, 180),
    "temperature": (r"hourly\.temperature_2m#", -60, 60),
    "precipitation": (r"hourly\.(precipitation|rain|snowfall)#", 0, math.inf),
    "wind": (r"hourly\.wind(speed|gusts)_10m#", 0, math.inf),
    "position": (r".*#\.position", 1, math.inf),
    "negative": (rf".*#\.({COUNTERS})", 0, math.inf),
}
ALLOWED_VALUES = {
    "status": STATUSES,
    "score.winner": WINNERS,
    "score.duration": DURATIONS,
}
SUM_CONSTRAINTS = {
    "games": {"playedGames": -1, "won": 1, "draw": 1, "lost": 1},
    "goal_difference": {"goalDifference": -1, "goalsFor": 1, "goalsAgainst": -1},
}

# Deliberately invalid synthetic values that can be injected anywhere in a document.
FUZZ_VALUES = [
    *(None, True, False, -1, 0, 2.5, 3.0, 1e30, 200, math.nan, -math.inf),
    *(
        "",
        "lots",
        "NaN",
        'a "NaN" ü',
        "7",
        "-2",
        "95.5",
        "1e3",
        [],
        {},
        [1, None],
        [[{}]],
    ),
    {"a.b": {"c[0]": [True, {"\\": "x"}]}, "": {"": 0}, "ID": None},
]


def errors_in(path: str, text: str) -> Iterator[tuple]:
    """Yield (file path, document index, field path, rule, JSON type) for each validation error."""
    folder, documents = _parse_documents(path, text)
    if folder in (None, "discussion_data"):
        return
    if documents is None:
        yield path, 0, "", "unreadable", None
    for index, document in enumerate(documents or []):
        for field_path, rule, value in _validate_value(
            document, SCHEMAS[folder], "", folder.split("_")[0]
        ):
            yield path, index, field_path[1:], rule, _get_json_type(value)


def extras_in(path: str, text: str) -> Iterator[tuple]:
    """Yield (file path, document index, field path, JSON type, text, number) per extra leaf."""
    folder, documents = _parse_documents(path, text)
    for index, document in enumerate(documents or []):
        for field_path, value in _find_extra_fields(document, SCHEMAS[folder], ""):
            text_value = {"text": value, "boolean": json.dumps(value)}.get(
                json_type := _get_json_type(value)
            )
            yield path, index, field_path[1:], json_type, text_value, (
                float(value) if json_type == "number" else None
            )


def spoiled(text: str, rng: random.Random) -> str:
    """Fuzz a JSON string by randomly replacing, removing, adding or list-wrapping values."""

    def mutate(value, rate: float):
        if rng.random() < rate:
            return rng.choice([*FUZZ_VALUES, [value], [value, value]])
        if isinstance(value, list):
            return [mutate(item, 0.02) for item in value]
        if not isinstance(value, dict):
            return value
        mutated = {
            key: mutate(item, 0.06)
            for key, item in value.items()
            if rng.random() > 0.03
        }
        return mutated | (
            {"added": rng.choice(FUZZ_VALUES)} if rng.random() < 0.1 else {}
        )

    try:
        return json.dumps(mutate(json.loads(text), 0.05), indent=rng.choice([None, 1]))
    except ValueError:
        return text


def _parse_documents(path: str, text: str) -> tuple[str | None, list | None]:
    path_match = re.fullmatch(r"([^/]*)/[^/]*\.json", path)
    if not path_match or path_match[1] not in SCHEMAS:
        return None, None

    def parse_finite(number: str) -> float | None:
        return float(number) if math.isfinite(float(number)) else None

    try:
        parsed = json.loads(text, parse_constant=parse_finite, parse_float=parse_finite)
    except ValueError:
        parsed = None
    if isinstance(parsed, list) and path_match[1] in ("match_data", "discussion_data"):
        return path_match[1], parsed
    return path_match[1], [parsed] if isinstance(parsed, dict) else None


def _get_json_type(value) -> str:
    return "absent" if value is ABSENT else JSON_TYPE_NAMES.get(type(value), "number")


def _parse_number(value, whole: bool) -> float | None:
    is_decimal = isinstance(value, str) and re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?", value
    )
    if not (is_decimal or isinstance(value, int | float)):
        return None
    if not whole:
        return float(value)
    return int(float(value)) if float(value).is_integer() else None


def _validate_value(value, data_type, field_path: str, source: str) -> Iterator[tuple]:
    normalized_path = re.sub(r"\[\d+]", "#", field_path[1:])
    expected_type = {StructType: dict, ArrayType: list, StringType: str}.get(
        type(data_type)
    )
    number = _parse_number(value, whole=not isinstance(data_type, DoubleType))
    if value is None or value is ABSENT:
        yield from [(field_path, "required", value)] * bool(
            re.fullmatch(REQUIRED[source], normalized_path)
        )
    elif not isinstance(value, expected_type) if expected_type else number is None:
        yield field_path, "type", value
    elif expected_type is dict:
        for field in data_type:
            if (child_path := f"{field_path}.{field.name}") != ".season.winner":
                yield from _validate_value(
                    value.get(field.name, ABSENT), field.dataType, child_path, source
                )
        for rule, signs in (
            SUM_CONSTRAINTS.items() if normalized_path.endswith("table#") else ()
        ):
            terms = {key: _parse_number(value.get(key), whole=True) for key in signs}
            if None not in terms.values() and sum(
                signs[key] * terms[key] for key in signs
            ):
                yield field_path, rule, value
    elif expected_type is list:
        for index, item in enumerate(value):
            yield from _validate_value(
                item, data_type.elementType, f"{field_path}[{index}]", source
            )
    elif expected_type is str:
        if value not in ALLOWED_VALUES.get(normalized_path, [value]):
            yield field_path, normalized_path.split(".")[-1], value
    else:
        for rule, (path_pattern, min_value, max_value) in VALUE_RANGES.items():
            if not min_value <= number <= max_value and re.fullmatch(
                path_pattern, normalized_path
            ):
                yield field_path, rule, value


def _find_extra_fields(value, data_type, field_path: str) -> Iterator[tuple]:
    """Yield leaves that are not in the schema. If `data_type` is None, every leaf is extra."""
    if isinstance(value, dict) and value and isinstance(data_type, StructType | None):
        for key, item in value.items():
            child_type = (
                data_type[key].dataType
                if data_type and key in data_type.names
                else None
            )
            yield from _find_extra_fields(
                item, child_type, field_path + "." + re.sub(r"([.\[\\])", r"\\\1", key)
            )
    elif isinstance(value, list) and value:
        if field_path == ".score" and data_type:
            data_type = ArrayType(data_type)
        for index, item in enumerate(
            value if isinstance(data_type, ArrayType | None) else ()
        ):
            yield from _find_extra_fields(
                item, data_type and data_type.elementType, f"{field_path}[{index}]"
            )
    elif data_type is None:
        yield field_path, value
