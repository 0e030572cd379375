"""Freshness checks on the processed tables, to detect sources that have stopped delivering data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, date_diff, lit

from touchline.discussions.records import DISCUSSIONS
from touchline.matches.processed import MATCHES
from touchline.standings.processed import LEAGUE_TABLES
from touchline.weather.processed import MATCH_WEATHER
from touchline.workspace import JobResult, TableSpec, Workspace, job

FRESHNESS = TableSpec("quality/freshness")

DATED_TABLES = {
    "matches": MATCHES,
    "weather": MATCH_WEATHER,
    "standings": LEAGUE_TABLES,
    "discussions": DISCUSSIONS,
}


@job
def check_freshness(workspace: Workspace, days: int = 3) -> JobResult:
    """Record each table's latest dates with their `row_count` and lag from the run date (`days_behind`).

    Dates are taken from the partition directory names, and only those partitions are read.
    """
    latest_dfs = (
        workspace.read_latest(spec, days).select(lit(name), *spec.partition_by)
        for name, spec in DATED_TABLES.items()
    )
    freshness_df = (
        reduce(DataFrame.union, latest_dfs)
        .toDF("table_name", "record_date")
        .groupBy("table_name", "record_date")
        .agg(count("*").alias("row_count"))
        .withColumn("days_behind", date_diff(lit(workspace.today), "record_date"))
    )
    rows_written = workspace.table(FRESHNESS).replace(freshness_df)
    return JobResult(workspace.read(FRESHNESS), {"dates": rows_written})
