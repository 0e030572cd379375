"""Expose stored and converted records to SQL users as catalog tables with fixed names.

Each catalog table is an external table over a raw table's `converted` partition, partitioned by
`record_date`. Conversion jobs write directly to that location and the store's documents are added
once, so publishing never copies data twice: it only syncs added and removed partitions to the
catalog.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from touchline.operators.counting import count_rows_by_table
from touchline.raw.convert import STORED_VERSION_COLUMNS, raw_rows, build_raw_table_spec
from touchline.raw.formats import FORMATS, FileFormat
from touchline.session import limit_listing_parallelism, scoped_settings
from touchline.sources.filesystem import Location
from touchline.sources.layout import TARGET_FILE_BYTES
from touchline.sources.scratch import materialize
from touchline.sources.table import Table
from touchline.workspace import JobResult, Workspace, job

TABLE_PREFIX = "raw_"


def register_external_table(
    spark: SparkSession, table_name: str, path: str, schema: StructType
) -> None:
    """Create or update an external table at `path`, partitioned by the schema's last column."""
    # The catalog would resolve a relative path against its own warehouse directory.
    location = Location(spark, path)
    location.make_folder()
    description = f"Raw records in {location}"
    if spark.catalog.tableExists(table_name):
        existing_table = spark.catalog.getTable(table_name)
        if existing_table.tableType != "EXTERNAL":
            raise ValueError(
                f"The name {table_name} is taken by a view or a table that owns its data."
            )
        if existing_table.description != description:
            # Its partitions point to another location. Dropping an external table keeps its files.
            spark.sql(f"DROP TABLE {table_name}")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet
            PARTITIONED BY ({schema.names[-1]}) LOCATION {{folder}} COMMENT {{description}}""",
        folder=str(location),
        description=description,
    )
    with scoped_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
        spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")


def get_records_path(table: Table) -> str:
    """Return the path of a raw table's `converted` partition."""
    return f"{table.path}/{table.partition('converted')}"


def read_catalog_table(
    workspace: Workspace, kind: FileFormat, prefix: str = TABLE_PREFIX
) -> DataFrame:
    """Read a raw table's records through the session catalog table `<prefix><name>`.

    The table and its partitions are registered first, because they do not persist across sessions
    without a metastore.
    """
    table = workspace.table(build_raw_table_spec(kind))
    schema_df = table.read([]).drop(
        "outcome", "unreadable_text", *STORED_VERSION_COLUMNS
    )
    register_external_table(
        workspace.spark, prefix + kind.name, get_records_path(table), schema_df.schema
    )
    return workspace.spark.table(prefix + kind.name)


def read_catalog_tables(
    workspace: Workspace, prefix: str = TABLE_PREFIX
) -> dict[str, DataFrame]:
    """Read the catalog tables of all four file formats, keyed by format name."""
    return {kind.name: read_catalog_table(workspace, kind, prefix) for kind in FORMATS}


def filter_date_range(
    records_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter a catalog table to an inclusive date range; pruned partitions are never listed."""
    return records_df.filter(col("record_date").between(start_date, end_date))


@job
def register_raw_tables(
    workspace: Workspace,
    prefix: str = TABLE_PREFIX,
    file_bytes: int = TARGET_FILE_BYTES,
) -> JobResult:
    """Publish each store and the records converted from its landed files as a catalog table.

    `file_path` identifies a converted record's source. Records are not validated or deduplicated.
    """
    for kind in FORMATS:
        _sync_from_store(
            workspace,
            kind,
            workspace.table(build_raw_table_spec(kind, file_bytes=file_bytes)),
        )
    with limit_listing_parallelism(workspace.spark):
        counts_df = materialize(
            count_rows_by_table(read_catalog_tables(workspace, prefix))
        )
    return JobResult(counts_df, dict(counts_df.collect()))


def _sync_from_store(workspace: Workspace, kind: FileFormat, table: Table) -> None:
    """Append the store's new documents and rewrite partitions with updated or deleted ones.

    Changes are detected by comparing names and digests, which avoids shuffling unchanged documents.
    """
    documents_df = workspace.read(kind.store).drop(*kind.store.partition_by)
    digest_sql = f"xxhash64(to_json(struct({', '.join(sorted(documents_df.columns))})))"
    documents_df = documents_df.selectExpr(
        "*",
        f"{kind.stored_name} AS stored_as",
        f"{digest_sql} AS digest",
        "'converted' AS outcome",
    )
    if not table.exists():
        table.append(raw_rows(kind.stored_records(documents_df), kind))
        return
    version_keys = list(STORED_VERSION_COLUMNS)
    published_df = (
        table.read()
        .filter("stored_as IS NOT NULL")
        .select(*version_keys, *table.partition_by)
    )
    changes_df = materialize(
        documents_df.selectExpr(*version_keys, "true AS is_current")
        .join(published_df.distinct(), version_keys, "full")
        .filter("is_current IS NULL OR outcome IS NULL")
    )
    upserts_df = documents_df.join(
        changes_df.filter("is_current"), version_keys, "semi"
    )
    stale_partitions = table.partitions_of(changes_df.filter("is_current IS NULL"))
    existing_df = table.read(stale_partitions)
    # Records converted from files have null version keys. Keep them out of the join to avoid skew.
    unchanged_df = existing_df.filter("stored_as IS NOT NULL").join(
        changes_df, version_keys, "anti"
    )
    output_df = raw_rows(kind.stored_records(upserts_df), kind).unionByName(
        existing_df.filter("stored_as IS NULL")
    )
    table.replace_partitions(output_df.unionByName(unchanged_df), stale_partitions)
