"""Preserve fields that conversion drops, such as match odds, so SQL users can query them by path.

SELECT file_path, number_value FROM extra_fields WHERE field_path = 'odds.homeWin'
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, regexp_replace

from touchline.raw import formats
from touchline.raw.convert import FILE_VERSION_COLUMNS, find_pending_files
from touchline.session import scoped_settings
from touchline.sources.json_nodes import (
    PARSER_SETTINGS,
    WHOLE_FILE_INDEX,
    SchemaPathIndex,
    DocumentSchema,
    leaves,
    nodes,
)
from touchline.sources.landing import to_source_schema, is_json_in_folders, top_folder
from touchline.sources.schemas import DISCUSSION, MATCH, WEATHER
from touchline.standings.store import SOURCE_STANDINGS
from touchline.workspace import JobResult, TableSpec, Workspace, job

# The `field` partition holds the values. `read` and `failed` hold one row per file, and `failed`
# rows include the file's text.
EXTRA_FIELDS = TableSpec("raw/extra_fields", partition_by=("outcome",))

SHAPES = (
    DocumentSchema(
        formats.MATCH_FILES.folders,
        to_source_schema(MATCH, True),
        listed=True,
        wrapped=("score",),
    ),
    DocumentSchema(formats.WEATHER_FILES.folders, to_source_schema(WEATHER)),
    DocumentSchema(
        formats.STANDINGS_FILES.folders, to_source_schema(SOURCE_STANDINGS, True)
    ),
    DocumentSchema(
        formats.DISCUSSION_FILES.folders, to_source_schema(DISCUSSION), listed=True
    ),
)


def extract_extra_fields(files_df: DataFrame) -> DataFrame:
    """Return `EXTRA_FIELDS` rows for the leaves at or below keys missing from the declared schemas.

    A leaf is a scalar, an empty object or an empty array. It has a `field_path` such as
    `referees[0].badge`, a `value_kind`, and a `text_value` (also for booleans) or a `number_value`.
    `item_index` is its document's position in the file.
    """
    with scoped_settings(files_df.sparkSession, PARSER_SETTINGS):
        leaves_df = leaves(
            nodes(
                files_df, SchemaPathIndex(SHAPES, scalars=False), keep="place IS NULL"
            )
        )
    return leaves_df.selectExpr(
        *FILE_VERSION_COLUMNS,
        "item_index",
        "substr(field_path, 2) AS field_path",
        "value_kind",
        "IF(value_kind IN ('text', 'boolean'), string(value), NULL) AS text_value",
        "IF(value_kind = 'number', try_cast(value AS double), NULL) AS number_value",
        "IF(value_kind IS NULL, string(value), NULL) AS unreadable_text",
        f"IF(item_index = {WHOLE_FILE_INDEX}, nvl2(value_kind, 'read', 'failed'), 'field') AS outcome",
    )


def summarize_field_usage(fields_df: DataFrame) -> DataFrame:
    """Summarize source fields missing from the declared schemas, to guide schema evolution.

    Returns one row per `folder`, `field_pattern` (a path with `[]` for array indices) and
    `value_kind`, with `value_count`, `file_count`, and the earliest and latest file modification
    times as `first_seen` and `last_seen`.
    """
    field_pattern = regexp_replace("field_path", r"(\\.)|(\[)\d+", "$1$2").alias(
        "field_pattern"
    )
    return fields_df.groupBy(
        top_folder().alias("folder"), field_pattern, "value_kind"
    ).agg(
        count("*").alias("value_count"),
        count_distinct("file_path").alias("file_count"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
    )


@job
def keep_extra_fields(workspace: Workspace) -> JobResult:
    """Append extra fields from landed JSON files not yet in the table, even if already stored."""
    table = workspace.table(EXTRA_FIELDS)
    files_df = workspace.landed(*formats.JSON_FOLDERS).filter(
        is_json_in_folders(*formats.JSON_FOLDERS)
    )
    pending_df, skipped_count = find_pending_files(files_df, table)
    observation = Observation()
    outcome = col("outcome")
    count_exprs = (
        count_if(outcome == name).alias(name) for name in ("read", "failed", "field")
    )
    table.append(extract_extra_fields(pending_df).observe(observation, *count_exprs))
    fields_df = (
        table.read().filter("outcome = 'field'").drop("outcome", "unreadable_text")
    )
    return JobResult(fields_df, {**observation.get, "skipped": skipped_count})
