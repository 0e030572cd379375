"""Discussion records: the store, its processed table, and validation against matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from touchline.functions.columns import fields, or_empty
from touchline.functions.numbers import parse_id
from touchline.functions.text import clean_name
from touchline.functions.times import from_epoch, parse_date, to_utc_date
from touchline.operators.joins import disable_broadcast
from touchline.workspace import (
    Dates,
    JobResult,
    TableSpec,
    Workspace,
    job,
    rebuild_table,
)

THREAD_TEXT_FIELDS = ("title", "body")

DISCUSSION_STORE = TableSpec.by_key_range(
    "stores/discussions",
    "match_id",
    initial=lambda workspace: workspace.input("discussion_docs"),
)
DISCUSSIONS = TableSpec(
    "processed/discussions",
    partition_by=("match_date",),
    initial=lambda workspace: process_discussions(workspace.read(DISCUSSION_STORE)),
)


def process_discussions(records: DataFrame) -> DataFrame:
    """Parse match dates and thread and comment timestamps; replace null arrays with empty ones."""

    def normalize_comment(comment: Column) -> Column:
        return struct(
            *fields(comment, "id", "body", "score", "author"),
            from_epoch(comment["created_utc"]).alias("created_at"),
        )

    def normalize_thread(thread: Column) -> Column:
        return struct(
            *fields(thread, "thread_type", "thread_id", *THREAD_TEXT_FIELDS),
            from_epoch(thread["created_utc"]).alias("created_at"),
            *fields(thread, "score", "num_comments"),
            or_empty(transform(thread["comments"], normalize_comment)).alias(
                "comments"
            ),
        )

    threads = or_empty(transform("threads", normalize_thread))
    return records.withColumns(
        {"match_date": parse_date("match_date"), "threads": threads}
    )


def threads_by_match(records: DataFrame) -> DataFrame:
    """Return `threads` by numeric `match_id`, dropping non-canonical IDs such as `007`."""
    numeric_id = col("match_id").try_cast("bigint")
    canonical_records = records.filter(numeric_id.cast("string") == col("match_id"))
    return canonical_records.select(numeric_id.alias("match_id"), "threads")


def audit_records(
    records: DataFrame, matches: DataFrame, match_id: Column | None = None
) -> DataFrame:
    """Validate each record against its match, adding `is_valid`, `passed` and `failed` columns.

    The first thread must be from the match date, and the record must name both teams. `match_id`
    is the numeric join key expression; the default parses digit-only IDs, allowing leading zeros.
    """
    match_details = matches.select(
        col("match_id").alias("played_id"),
        col("match_date").alias("played_on"),
        clean_name("home_team").alias("played_home"),
        clean_name("away_team").alias("played_away"),
    )
    first_thread_date = to_utc_date(from_epoch(get("threads.created_utc", 0)))
    checks = {
        "match_date": coalesce(first_thread_date == col("played_on"), lit(False)),
        "home_team": clean_name("home_team").contains(col("played_home")),
        "away_team": clean_name("away_team").contains(col("played_away")),
    }
    passed = array_compact(array(*(when(cond, name) for name, cond in checks.items())))
    failed = when(col("played_id").isNull(), lit(["not_found"])).otherwise(
        array_except(lit(list(checks)), "passed")
    )
    join_key = parse_id("match_id") if match_id is None else match_id
    return (
        records.join(
            disable_broadcast(match_details), join_key == col("played_id"), "left"
        )
        .withColumn("passed", passed)
        .withColumn("failed", failed)
        .select(
            *records.columns,
            (size("failed") == 0).alias("is_valid"),
            "passed",
            "failed",
        )
    )


@job
def transform_discussions(workspace: Workspace, dates: Dates = None) -> JobResult:
    """Rebuild the processed discussion table from the store, optionally limited to `dates`."""
    return rebuild_table(workspace, DISCUSSIONS, dates)
