"""Read landed files, derive keys from their names and decode their JSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    from_json,
    lit,
    regexp_replace,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from touchline.functions.columns import ColumnOrName, any_of, to_column
from touchline.sources.schemas import struct
from touchline.sources.text_files import list_files, with_file_text

MATCH_FOLDER = "match_data"
ARCHIVE_FOLDER = "weather_archive"
FORECAST_FOLDER = "weather_forecast"
STANDINGS_FOLDER = "standings_data"
DISCUSSION_FOLDER = "discussion_data"
ARTICLE_FOLDER = "match_summaries"

# Columns whose name differs from the source JSON key.
_JSON_KEY_BY_COLUMN = {
    "group_name": "group",
    "entries": "table",
    "timezone_name": "timezone",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def read_folder(
    spark: SparkSession, root: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Read the files under `root`, optionally limited to `folders`, with the `raw_files` schema."""
    return with_file_text(list_files(spark, root, folders), root)


def is_in_folders(*folders: str) -> Column:
    """Check whether `file_path` is in one of these top-level folders. Supports Parquet pushdown."""
    return any_of(*(col("file_path").startswith(f"{folder}/") for folder in folders))


def is_json_in_folders(*folders: str) -> Column:
    """Check whether `file_path` matches FOLDER/KEY.json for one of these folders."""
    return is_in_folders(*folders) & col("file_path").rlike(r"\A[^/]*/[^/]*\.json\z")


def is_article() -> Column:
    """Check whether `file_path` is a Markdown file anywhere under the article folder."""
    return is_in_folders(ARTICLE_FOLDER) & col("file_path").endswith(".md")


def top_folder() -> Column:
    """Return the top-level folder of `file_path`, or null if it has none."""
    return when(col("file_path").contains("/"), substring_index("file_path", "/", 1))


def file_name() -> Column:
    """Return the base name of `file_path`."""
    return substring_index("file_path", "/", -1)


def file_key() -> Column:
    """Return the file name without its extension."""
    return regexp_replace(file_name(), r"\.[^.]*\z", "")


def filter_json_files(files: DataFrame, *folders: str) -> DataFrame:
    """Filter to the JSON files directly in the given folders and add `file_key`."""
    return files.filter(is_json_in_folders(*folders)).withColumn("file_key", file_key())


def filter_article_files(files: DataFrame) -> DataFrame:
    """Filter to the summary articles and add `file_key`."""
    return files.filter(is_article()).withColumn("file_key", file_key())


def decode_object(
    text: ColumnOrName, schema: StructType, camel_case: bool = False
) -> Column:
    """Parse a single JSON object with `schema`, returning null for any other text."""
    is_valid = to_column(text).rlike(r"\A\s*\{") & is_single_json_value(text)
    return when(is_valid, decode(text, schema, camel_case))


def decode_objects(
    text: ColumnOrName, schema: StructType, camel_case: bool = False
) -> Column:
    """Parse a JSON array of objects, or a single object as a one-element array.

    Null elements are dropped. Returns null for any other text.
    """
    is_valid = to_column(text).rlike(r"\A\s*[\[{]") & is_single_json_value(text)
    return when(is_valid, array_compact(decode(text, ArrayType(schema), camel_case)))


def decode(text: ColumnOrName, data_type: DataType, camel_case: bool = False) -> Column:
    """Parse JSON using the source's key names, then rename the fields to match `data_type`.

    Unknown keys are ignored; missing keys and type mismatches become null.
    """
    return from_json(
        text, to_source_schema(data_type, camel_case), _STRICT_JSON_OPTIONS
    ).cast(data_type)


def is_single_json_value(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON value."""

    # from_json returns partial results for truncated documents and ignores trailing content.
    # A trailing sentinel is reached in both the field and array wrappers only for a single value.
    def reaches_sentinel(prefix: str, suffix: str) -> Column:
        wrapped = concat(lit(prefix), to_column(text), lit(suffix + ',"reached":true}'))
        return from_json(wrapped, "reached boolean", _STRICT_JSON_OPTIONS)["reached"]

    return reaches_sentinel('{"value":', "") & reaches_sentinel('{"value":[', "]")


def to_source_schema(data_type: DataType, camel_case: bool = False) -> DataType:
    """Recursively replace the column names in `data_type` with the source's JSON key names."""
    if isinstance(data_type, ArrayType):
        return ArrayType(to_source_schema(data_type.elementType, camel_case))
    if isinstance(data_type, StructType):
        keys = [_to_json_key(name, camel_case) for name in data_type.names]
        types = [to_source_schema(field.dataType, camel_case) for field in data_type]
        return struct(**dict(zip(keys, types)))
    return data_type


def _to_json_key(name: str, camel_case: bool) -> str:
    key = _JSON_KEY_BY_COLUMN.get(name, name)
    first, *rest = key.split("_")
    return first + "".join(word.title() for word in rest) if camel_case else key
