"""Data quality scans of the stores and their recent pass rates."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    struct,
    try_divide,
)

from touchline.discussions.records import DISCUSSION_STORE, audit_records
from touchline.functions.columns import lookup
from touchline.functions.numbers import finite
from touchline.matches.processed import read_matches
from touchline.matches.rules import MATCH_RULES
from touchline.matches.store import MATCH_STORE
from touchline.operators.frames import create_single_row_df
from touchline.operators.keyed import get_top_n_per_key
from touchline.operators.validation import check
from touchline.sources.scratch import materialize
from touchline.standings.rules import STANDINGS_RULES
from touchline.standings.store import STANDINGS_STORE
from touchline.weather.rules import WEATHER_RULES
from touchline.weather.store import WEATHER_STORE
from touchline.workspace import JobResult, TableSpec, Workspace, job

# Number of recent scans averaged into each monitored table's pass rate.
RECENT_SCAN_LIMITS = {"matches": 4, "weather": 9, "discussions": 4, "standings": 5}
DEFAULT_RECENT_SCAN_LIMIT = 4
MONITORED_TABLES = list(RECENT_SCAN_LIMITS)

SCAN_HISTORY = TableSpec.by_key_range(
    "quality/scans",
    "scan_id",
    initial=lambda workspace: workspace.input("quality_scans"),
)


def recent_pass_rates(history: DataFrame) -> DataFrame:
    """Return each table's mean recent score, or 0 if it has none. Monitored tables always appear."""
    scans = history.withColumn("score", finite("job_quality_result.score"))
    latest_first = [isnull("score"), desc("job_start_time"), desc("scan_id")]
    max_scan_limit = max(DEFAULT_RECENT_SCAN_LIMIT, *RECENT_SCAN_LIMITS.values())
    scan_limit = coalesce(
        lookup(RECENT_SCAN_LIMITS, "scanned_table"), lit(DEFAULT_RECENT_SCAN_LIMIT)
    )
    monitored_df = create_single_row_df(
        history.sparkSession, scanned_table=explode(lit(MONITORED_TABLES))
    )
    return (
        get_top_n_per_key(
            scans, ["scanned_table"], latest_first, max_scan_limit, "recency"
        )
        .filter(col("recency") <= scan_limit)
        .select("scanned_table", "score")
        .unionByName(monitored_df, allowMissingColumns=True)
        .groupBy("scanned_table")
        .agg(
            count("score").cast("int").alias("scans_used"),
            coalesce(avg("score"), lit(0.0)).alias("pass_rate"),
        )
    )


def compute_scan_score(
    table_name: str, validated: DataFrame, start_time: datetime
) -> DataFrame:
    """Return one row with the percentage of valid documents, which is null for an empty table."""
    total = count("*")
    passed = count_if("is_valid")
    return validated.agg(
        lit(table_name).alias("scanned_table"),
        lit(start_time).alias("job_start_time"),
        total.alias("checked"),
        passed.alias("passed"),
        try_divide(100.0 * passed, total).alias("score"),
    )


@job
def scan_stores(workspace: Workspace) -> JobResult:
    """Validate the four stores and add their scores to the scan history, skipping duplicates."""
    validated_by_table = {
        "matches": check(workspace.read(MATCH_STORE), MATCH_RULES),
        "weather": check(workspace.read(WEATHER_STORE), WEATHER_RULES),
        "discussions": audit_records(
            workspace.read(DISCUSSION_STORE), read_matches(workspace)
        ),
        "standings": check(workspace.read(STANDINGS_STORE), STANDINGS_RULES),
    }
    score_dfs = (
        compute_scan_score(name, df, workspace.now)
        for name, df in validated_by_table.items()
    )
    scores = materialize(reduce(DataFrame.union, score_dfs))

    history = workspace.table(SCAN_HISTORY)
    existing_scans = history.read()
    last_id = existing_scans.agg(F.max("scan_id")).first()[0] or 0
    current_run_scans = existing_scans.filter(
        col("job_start_time") == workspace.now
    ).drop("scan_id")
    scan_id = last_id + array_position(lit(MONITORED_TABLES), col("scanned_table"))
    new_scans = (
        scores.withColumn("job_quality_result", struct("score"))
        .select(*current_run_scans.columns)
        .subtract(current_run_scans)
        .withColumn("scan_id", scan_id)
    )
    history.upsert(new_scans.select(*existing_scans.columns))
    return JobResult(scores, dict(scores.select("scanned_table", "score").collect()))
