"""Landing folders and record definitions for the four JSON file formats."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from touchline.discussions.records import DISCUSSION_STORE
from touchline.functions.columns import fields
from touchline.functions.numbers import finite, finite_sql, parse_id
from touchline.functions.times import parse_date, parse_hour, to_utc_date
from touchline.matches.processed import NAMED_REFEREES
from touchline.matches.store import MATCH_STORE, match_date
from touchline.sources import landing
from touchline.sources.schemas import (
    DISCUSSION,
    HOURLY_SERIES,
    MATCH,
    SCORE,
    TABLE_ENTRY,
    TEXT,
    WEATHER,
    extend_schema,
)
from touchline.standings.entries import flatten_entries_with_index
from touchline.standings.store import STANDINGS_STORE, decode_standings, with_winner_id
from touchline.weather.readings import MEASURES
from touchline.weather.store import WEATHER_STORE
from touchline.workspace import TableSpec, Workspace

# Columns that each league table entry inherits from its parent document.
_ENTRY_CONTEXT_COLUMNS = ("fetch_date", "competition_id", "season")


def _with_default_item_index(documents: DataFrame) -> DataFrame:
    return documents.withColumn("item_index", lit(0))


@dataclass(frozen=True)
class FileFormat:
    """Defines how one kind of landed JSON file is converted to raw table records.

    `records` decodes a file into an array of records, or null if it is unreadable. `adjustments`
    returns the columns to add or replace to produce `columns`, and `record_date` returns the
    partition date. `stored_name` is a SQL expression for the name of the file that would duplicate
    a row of `store`, and `stored_records` converts store rows to records.
    """

    name: str
    folders: tuple[str, ...]
    store: TableSpec
    stored_name: str
    columns: tuple[str, ...]
    record_date: Callable[[], Column]
    records: Callable[[], Column]
    adjustments: Callable[[], dict[str, Column]] = dict
    stored_records: Callable[[DataFrame], DataFrame] = _with_default_item_index

    def stored_names(self, workspace: Workspace) -> DataFrame:
        return workspace.read(self.store).selectExpr(f"{self.stored_name} AS file_name")


def _decode_match_records() -> Column:
    return landing.decode_objects(
        "file_text", extend_schema(MATCH, score=TEXT), camel_case=True
    )


def _match_adjustments() -> dict[str, Column]:
    # The score may be an object or an array of objects; decoding it as an array handles both.
    scores = landing.decode("score", ArrayType(SCORE), camel_case=True)
    return {"score": get(scores, 0), "referees": expr(NAMED_REFEREES)}


def _decode_weather_records() -> Column:
    return _extract_records(landing.decode_object("file_text", WEATHER), array)


def _weather_adjustments() -> dict[str, Column]:
    filled_series_sql = ", ".join(
        (
            f"transform(hourly.{name}, x -> coalesce({finite_sql('x')}, 0)) AS {name}"
            if name in MEASURES
            else f"CAST(NULL AS array<double>) AS {name}"
        )
        for name in HOURLY_SERIES
    )
    return {
        "match_id": parse_id(landing.file_key()),
        **{name: finite(name) for name in ("latitude", "longitude", "elevation")},
        "hourly_units": col("hourly_units").withField(
            "visibility", lit(None).cast("string")
        ),
        "hourly": expr(f"struct(hourly.time, {filled_series_sql})"),
    }


def _earliest_hour() -> Column:
    return array_min(transform("hourly.time", lambda text: parse_hour(text)))


def _decode_standings_records() -> Column:
    def extract_entries(document: Column) -> Column:
        return flatten_entries_with_index(
            document["standings"], *fields(document, *_ENTRY_CONTEXT_COLUMNS)
        )

    return _extract_records(decode_standings("file_text"), extract_entries)


def _standings_adjustments() -> dict[str, Column]:
    return {
        "fetch_date": parse_date("fetch_date"),
        "competition_id": parse_id("competition_id"),
        "season": with_winner_id("season"),
    }


def _explode_stored_entries(documents: DataFrame) -> DataFrame:
    entries = posexplode(flatten_entries_with_index("standings")).alias(
        "item_index", "entry"
    )
    return documents.select("*", entries).select("*", "entry.*")


def _extract_records(document: Column, extractor: Callable[[Column], Column]) -> Column:
    """Return `extractor(document)`, or null if the document is null.

    Binding the document to a lambda variable ensures that it is decoded only once.
    """
    record_arrays = transform(
        array(document), lambda doc: when(doc.isNotNull(), extractor(doc))
    )
    return flatten(record_arrays)


MATCH_FILES = FileFormat(
    name="matches",
    folders=(landing.MATCH_FOLDER,),
    store=MATCH_STORE,
    stored_name="id || '.json'",
    columns=tuple(MATCH.names),
    record_date=match_date,
    records=_decode_match_records,
    adjustments=_match_adjustments,
)
WEATHER_FILES = FileFormat(
    name="weather",
    folders=(landing.ARCHIVE_FOLDER, landing.FORECAST_FOLDER),
    store=WEATHER_STORE,
    stored_name="match_id || '.json'",
    columns=("match_id", *WEATHER.names),
    record_date=lambda: to_utc_date(_earliest_hour()),
    records=_decode_weather_records,
    adjustments=_weather_adjustments,
)
STANDINGS_FILES = FileFormat(
    name="standings",
    folders=(landing.STANDINGS_FOLDER,),
    store=STANDINGS_STORE,
    stored_name="file_name",
    columns=(
        *_ENTRY_CONTEXT_COLUMNS,
        "group_index",
        "entry_index",
        "standing_type",
        *TABLE_ENTRY.names,
    ),
    record_date=lambda: col("fetch_date"),
    records=_decode_standings_records,
    adjustments=_standings_adjustments,
    stored_records=_explode_stored_entries,
)
DISCUSSION_FILES = FileFormat(
    name="discussions",
    folders=(landing.DISCUSSION_FOLDER,),
    store=DISCUSSION_STORE,
    stored_name="match_id || '.json'",
    columns=tuple(DISCUSSION.names),
    record_date=lambda: parse_date("match_date"),
    records=lambda: landing.decode_objects("file_text", DISCUSSION),
)
FORMATS = (MATCH_FILES, WEATHER_FILES, STANDINGS_FILES, DISCUSSION_FILES)
JSON_FOLDERS = tuple(folder for kind in FORMATS for folder in kind.folders)
