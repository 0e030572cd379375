"""Compact the small files that repeated loads leave in the raw tables' date partitions."""

from collections import Counter
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
)

from touchline.functions.times import parse_date
from touchline.raw.catalog import TABLE_PREFIX, read_catalog_table, get_records_path
from touchline.raw.convert import build_raw_table_spec
from touchline.raw.formats import FORMATS
from touchline.session import limit_listing_parallelism, scoped_settings, get_task_count
from touchline.sources.layout import TARGET_FILE_BYTES
from touchline.sources.scratch import materialize_with_metrics
from touchline.sources.table import Table
from touchline.workspace import JobResult, Workspace, job

_NEEDS_COMPACTION = "small_files > 1"


@job
def compact_raw_tables(
    workspace: Workspace,
    file_bytes: int = TARGET_FILE_BYTES,
    prefix: str = TABLE_PREFIX,
) -> JobResult:
    """Compact partitions with multiple files under half of `file_bytes`; records are unchanged.

    Returns `file_count` and `bytes` per table and date after compaction, along with total file and
    byte counts before and after. The tables must already be registered.
    """
    report_dfs, metrics = [], Counter()
    for kind in FORMATS:
        table = replace(
            workspace.table(build_raw_table_spec(kind, file_bytes=file_bytes)),
            gather=False,
        )
        read_catalog_table(workspace, kind, prefix)
        stats_df, totals = _get_file_stats(table)
        metrics.update(files_before=totals["files"], bytes_before=totals["bytes"])
        metrics.update(merged_dates=totals["crowded"])
        # Compacted files are smaller than their combined inputs, so another pass may be needed.
        while totals["crowded"]:
            _compact_partitions(
                table, stats_df.filter(_NEEDS_COMPACTION), totals["merged_bytes"]
            )
            workspace.spark.catalog.refreshTable(prefix + kind.name)
            stats_df, totals = _get_file_stats(table)
        metrics.update(files_after=totals["files"], bytes_after=totals["bytes"])
        report_dfs.append(stats_df.withColumn("table_name", lit(kind.name)))
    output_columns = "table_name", "record_date", "file_count", "bytes"
    return JobResult(
        reduce(DataFrame.union, report_dfs).select(*output_columns), dict(metrics)
    )


def _get_file_stats(table: Table) -> tuple[DataFrame, dict[str, int]]:
    """Return per-date file statistics and table totals without opening any files.

    The `wanted` column is each date's target file count.
    """
    spark = table.spark
    records_path = get_records_path(table)
    with limit_listing_parallelism(spark):
        files_df = spark.read.load(records_path, "binaryFile", recursiveFileLookup=True)
    record_date = parse_date(regexp_extract("path", r"=([^/=]*)/[^/]*\z", 1)).alias(
        "record_date"
    )
    stats_df = files_df.groupBy(record_date).agg(
        count("*").alias("file_count"),
        F.sum("length").alias("bytes"),
        count_if(2 * col("length") < table.file_bytes).alias("small_files"),
    )
    # Always reduce the file count, so compaction terminates even if a record exceeds `file_bytes`.
    target_files_sql = (
        f"greatest(least(bigint(round(bytes / {table.file_bytes})), file_count - 1), 1)"
    )
    with scoped_settings(
        spark, {"spark.sql.files.maxPartitionNum": get_task_count(spark)}
    ):
        return materialize_with_metrics(
            stats_df.withColumn("wanted", expr(target_files_sql)),
            files=expr("zeroifnull(sum(file_count))"),
            bytes=expr("zeroifnull(sum(bytes))"),
            crowded=expr(f"count_if({_NEEDS_COMPACTION})"),
            merged_bytes=expr(f"sum(IF({_NEEDS_COMPACTION}, bytes, 0))"),
        )


def _compact_partitions(table: Table, stats_df: DataFrame, size: int) -> None:
    """Repartition each date's records evenly into `wanted` files, each written by a separate task.

    `stats_df` has one row per date, so it is small enough for a global window and a broadcast.
    """
    partitions = table.partitions_of(stats_df.withColumn("outcome", lit("converted")))
    file_offset = (
        F.sum("wanted").over(Window.orderBy("record_date")).alias("first_file")
    )
    records_df = table.read(partitions)
    file_index = expr(
        "first_file + pmod(xxhash64(file_path, stored_as, item_index), wanted)"
    )
    task_count = max(size // table.file_bytes + 1, get_task_count(table.spark))
    repartitioned_df = records_df.join(
        broadcast(
            stats_df.select(col("record_date").alias("day"), "wanted", file_offset)
        ),
        expr("record_date <=> day"),
    ).repartitionById(task_count, (file_index % task_count).cast("int"))
    table.replace_partitions(repartitioned_df.select(*records_df.columns), partitions)
