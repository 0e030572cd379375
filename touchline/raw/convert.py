"""Incrementally convert landed JSON files to Parquet, processing each file once.

A raw table is partitioned by `outcome` and `record_date`: `converted` holds the records, `failed`
the unreadable files with their text, and `empty` the readable files without records. All three are
written in a single pass and commit, so the table itself tracks which files have been processed.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr, lit, posexplode_outer, when

from touchline.functions.columns import has_elements
from touchline.raw.formats import FileFormat
from touchline.sources.landing import file_name, filter_json_files
from touchline.sources.layout import TARGET_FILE_BYTES
from touchline.sources.scratch import materialize
from touchline.sources.table import Table
from touchline.workspace import JobResult, TableSpec, Workspace, job

# Lineage columns: each record comes from a version of either a landed file or a stored document.
FILE_VERSION_COLUMNS = {"file_path": "string", "modified_at": "timestamp"}
STORED_VERSION_COLUMNS = {"stored_as": "string", "digest": "bigint"}


def build_raw_table_spec(
    file_format: FileFormat, zone: str = "raw", file_bytes: int = TARGET_FILE_BYTES
) -> TableSpec:
    """Build the spec of the target table for files of the given format."""
    table_name = f"{zone}/{file_format.name}"
    return TableSpec(
        table_name, partition_by=("outcome", "record_date"), file_bytes=file_bytes
    )


def raw_rows(records: DataFrame, file_format: FileFormat) -> DataFrame:
    """Conform records to the raw table schema, filling missing lineage columns with nulls."""
    lineage_types = (
        FILE_VERSION_COLUMNS
        | STORED_VERSION_COLUMNS
        | {"item_index": "int", "unreadable_text": "string"}
    )
    input_columns = records.columns
    lineage_exprs = (
        name if name in input_columns else f"{lineage_types[name]}(NULL) AS {name}"
        for name in lineage_types
    )
    raw_df = records.selectExpr(*lineage_exprs, *file_format.columns, "outcome")
    return raw_df.withColumn("record_date", file_format.record_date())


def decode_files(files_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Decode files of this format into raw table rows, indexed within each file by `item_index`."""
    is_failed = col("records").isNull()
    outcome = (
        when(is_failed, "failed")
        .when(has_elements("records"), "converted")
        .otherwise("empty")
    )
    return (
        filter_json_files(files_df, *file_format.folders)
        .withColumn("records", file_format.records())
        .select(
            *FILE_VERSION_COLUMNS,
            outcome.alias("outcome"),
            when(is_failed, col("file_text")).alias("unreadable_text"),
            "records",
        )
        .select("*", posexplode_outer("records").alias("item_index", "record"))
        .select("*", "record.*")
        .drop("records", "record")
        .withColumns(file_format.adjustments())
        .transform(raw_rows, file_format)
    )


def filter_converted_records(raw_df: DataFrame) -> DataFrame:
    """Return the raw table records that were converted from landed files."""
    records_df = raw_df.filter("outcome = 'converted' AND file_path IS NOT NULL")
    return records_df.drop("outcome", "unreadable_text", *STORED_VERSION_COLUMNS)


def file_count_exprs() -> list[Column]:
    """Return aggregates that count readable files, unreadable files and records in decoded rows."""
    outcome = col("outcome")
    return [
        count_if((outcome == "empty") | (col("item_index") == 0)).alias("converted"),
        count_if(outcome == "failed").alias("failed"),
        count_if(outcome == "converted").alias("rows_written"),
    ]


def find_pending_files(
    files_df: DataFrame, table: Table, stored_names_df: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """Return the files not yet in the store or the table, and the number of files skipped.

    The check uses file metadata only, before any content is shuffled. A file whose `outcome` is
    `failed` becomes pending again once it has been modified.
    """
    listing_df = files_df.withColumn("done", lit(False))
    if stored_names_df is not None:
        stored_df = stored_names_df.withColumn("done", lit(True))
        listing_df = files_df.withColumn("file_name", file_name()).join(
            stored_df, "file_name", "left"
        )
    if table.exists():
        listing_df = _mark_converted(listing_df, table.read())
    observation = Observation()
    listing_df = listing_df.observe(observation, count_if("done").alias("skipped"))
    pending_versions_df = materialize(
        listing_df.filter("done IS NOT TRUE").select(*FILE_VERSION_COLUMNS)
    )
    return (
        files_df.join(pending_versions_df, list(FILE_VERSION_COLUMNS), "semi"),
        observation.get["skipped"],
    )


@job
def convert_files(
    workspace: Workspace,
    file_format: FileFormat,
    modified_before: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> JobResult:
    """Convert files not yet stored or converted, targeting `file_bytes` per output file."""
    table = workspace.table(build_raw_table_spec(file_format, file_bytes=file_bytes))
    files_df = filter_json_files(
        workspace.landed(*file_format.folders), *file_format.folders
    )
    if modified_before:
        files_df = files_df.filter(col("modified_at") < modified_before)
    pending_df, skipped_count = find_pending_files(
        files_df, table, file_format.stored_names(workspace)
    )
    observation = Observation()
    table.append(
        decode_files(pending_df, file_format).observe(observation, *file_count_exprs())
    )
    return JobResult(
        filter_converted_records(table.read()),
        {**observation.get, "skipped": skipped_count},
    )


def _mark_converted(listing_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    attempts_df = raw_df.groupBy("file_path").agg(
        expr("bool_or(outcome != 'failed') AS succeeded"),
        expr("max(modified_at) AS tried"),
    )
    is_processed = expr("done OR succeeded OR modified_at <= tried")
    return listing_df.join(attempts_df, "file_path", "left").withColumn(
        "done", is_processed
    )
