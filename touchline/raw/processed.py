"""Processed tables built from the raw catalog tables, which hold all landed data, validated or not.

Unlike the stores, these tables can contain duplicate keys, so they are kept separate from the
tables that feed the serving documents.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from touchline.discussions.records import process_discussions
from touchline.functions.times import to_utc_date
from touchline.matches.processed import flatten_matches, process_matches
from touchline.operators.counting import count_rows_by_table
from touchline.raw.catalog import read_catalog_tables
from touchline.session import limit_listing_parallelism
from touchline.sources.schemas import DISCUSSION
from touchline.standings.processed import build_tables_from_entries
from touchline.weather.readings import compute_pooled_means
from touchline.workspace import JobResult, TableSpec, Workspace, job

LANDED_TABLES = {
    "matches": TableSpec("processed_landed/matches", partition_by=("match_date",)),
    "weather": TableSpec("processed_landed/weather", partition_by=("match_date",)),
    "standings": TableSpec("processed_landed/standings", partition_by=("fetch_date",)),
    "discussions": TableSpec(
        "processed_landed/discussions", partition_by=("match_date",)
    ),
}


@job
def transform_named_tables(workspace: Workspace) -> JobResult:
    """Rebuild the four processed tables of landed records, deduplicating identical match rows."""
    raw_tables = read_catalog_tables(workspace)
    written_counts = {}

    def overwrite_table(name: str, df: DataFrame) -> None:
        with limit_listing_parallelism(workspace.spark):
            written_counts[name] = workspace.table(LANDED_TABLES[name]).replace(df)

    overwrite_table("matches", process_matches(raw_tables["matches"]).distinct())
    weather_means = compute_pooled_means(
        raw_tables["weather"], flatten_matches(process_matches(raw_tables["matches"]))
    )
    overwrite_table(
        "weather", weather_means.withColumn("match_date", to_utc_date("kickoff"))
    )
    overwrite_table("standings", build_tables_from_entries(raw_tables["standings"]))
    overwrite_table(
        "discussions",
        process_discussions(raw_tables["discussions"].select(*DISCUSSION.names)),
    )
    return JobResult(count_rows_by_table(raw_tables), written_counts)


def count_landed_rows(workspace: Workspace) -> DataFrame:
    """Count the rows in each raw catalog table (`span` is `all`) and processed date partition."""
    count_dfs = [
        count_rows_by_table(read_catalog_tables(workspace)).withColumn(
            "span", lit("all")
        )
    ]
    for name, spec in LANDED_TABLES.items():
        partition_value = coalesce(
            col(*spec.partition_by).cast("string"), lit("none")
        ).alias("span")
        counts = (
            workspace.read(spec)
            .groupBy(partition_value)
            .agg(count("*").alias("row_count"))
        )
        count_dfs.append(counts.withColumn("table_name", lit(f"{name}_processed")))
    return reduce(DataFrame.unionByName, count_dfs).select(
        "table_name", "span", "row_count"
    )
