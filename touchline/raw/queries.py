"""Query entry points for landed files, each run against a directory of input tables."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit

from touchline.discussions.records import THREAD_TEXT_FIELDS
from touchline.functions.columns import fields
from touchline.matches.store import full_time_goals, team_ids
from touchline.operators.nesting import split_struct_array
from touchline.raw import catalog, extras, formats, inventory
from touchline.raw.compaction import compact_raw_tables
from touchline.raw.convert import convert_files
from touchline.session import limit_listing_parallelism
from touchline.sources.schemas import DISCUSSION, TABLE_ENTRY
from touchline.sources.scratch import materialize
from touchline.weather.readings import MEASURES
from touchline.workspace import Workspace

FIRST_LOAD_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def match_convert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert pending match files and return their records."""
    records = convert_files(Workspace.scratch(spark, sf_dir), formats.MATCH_FILES).rows
    base_columns = "file_path", "item_index", "id", "utc_date", "status"
    return records.select(*base_columns, *team_ids(), *full_time_goals(), "referees")


def weather_convert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert pending weather files, filling missing values with 0 and dropping visibility."""
    records = convert_files(
        Workspace.scratch(spark, sf_dir), formats.WEATHER_FILES
    ).rows
    hourly_columns = [
        *fields("hourly", hour_texts="time"),
        *fields("hourly", *MEASURES),
    ]
    return records.select(
        "file_path", "match_id", "latitude", "longitude", *hourly_columns
    )


def standings_convert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert pending standings files, flattening them to one row per team entry."""
    records = convert_files(
        Workspace.scratch(spark, sf_dir), formats.STANDINGS_FILES
    ).rows
    return records.select(
        "file_path",
        "group_index",
        "entry_index",
        "fetch_date",
        "competition_id",
        col("season.id").alias("season_id"),
        "standing_type",
        col("position").alias("table_position"),
        *fields("team", team_id="id", team_name="name"),
        *(name for name in TABLE_ENTRY.names if name not in ("position", "team")),
    )


def discussion_convert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert pending discussion files, splitting thread titles and bodies into `thread_texts`."""
    records = convert_files(
        Workspace.scratch(spark, sf_dir), formats.DISCUSSION_FILES
    ).rows
    discussions = records.select("file_path", "item_index", *DISCUSSION.names)
    return split_struct_array(
        discussions, "threads", "thread_texts", THREAD_TEXT_FIELDS
    )


def landed_extra_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every landed value that the conversion schemas do not cover, with its field path."""
    return extras.keep_extra_fields(Workspace.scratch(spark, sf_dir)).rows.drop(
        "modified_at"
    )


def landed_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report undeclared source fields, how often they occur and when they were first seen."""
    return extras.summarize_field_usage(
        extras.keep_extra_fields(Workspace.scratch(spark, sf_dir)).rows
    )


def file_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every landed file with the keys parsed from its name and its processing state."""
    workspace = Workspace.scratch(spark, sf_dir)
    return inventory.build_file_inventory(
        workspace.landed(), inventory.get_stored_paths(workspace)
    )


def raw_tables_register(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the four stores as catalog tables and return each table's row count."""
    return catalog.register_raw_tables(Workspace.scratch(spark, sf_dir)).rows


def raw_tables_compact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row and file counts per catalog table and date after two incremental loads.

    The loads run as of the start of 2025 and as of now, and each is followed by compaction.
    """
    workspace = Workspace.scratch(spark, sf_dir)
    catalog.register_raw_tables(workspace)
    for modified_before in (FIRST_LOAD_TIME, None):
        for file_format in formats.FORMATS:
            convert_files(workspace, file_format, modified_before)
        file_counts = compact_raw_tables(workspace).rows
    is_second_load = col("modified_at") >= FIRST_LOAD_TIME
    record_dfs = (
        df.select(
            lit(name).alias("name"), col("record_date").alias("day"), "modified_at"
        )
        for name, df in catalog.read_catalog_tables(workspace).items()
    )
    row_counts = (
        reduce(DataFrame.union, record_dfs)
        .groupBy("name", "day")
        .agg(
            count("*").alias("row_count"), count_if(is_second_load).alias("added_rows")
        )
    )
    partition_stats = row_counts.join(
        file_counts, expr("name = table_name AND day <=> record_date")
    )
    with limit_listing_parallelism(spark):
        return materialize(
            partition_stats.select(
                "table_name", "record_date", "row_count", "added_rows", "file_count"
            )
        )
