"""Jobs that select one thread per match and upsert the discussion records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from touchline.discussions.records import (
    DISCUSSION_STORE,
    audit_records,
    threads_by_match,
)
from touchline.discussions.threads import (
    MATCH_FLAIRS,
    POST_MATCH_FLAIR,
    validate_threads,
    creation_date,
    get_latest_threads,
    get_latest_threads_since,
    find_latest_creation_dates,
)
from touchline.linking.search import find_best_matches
from touchline.matches.processed import MATCHES, flatten_matches, read_matches
from touchline.operators.joins import disable_broadcast
from touchline.operators.keyed import value_count_exprs, collect_latest_values
from touchline.sources.schemas import DISCUSSION, THREAD
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.workspace import JobResult, Workspace, job

RECENT_DAYS = 2
OUTCOMES = ("inserted", "replaced", "known", "no_flair")


def select_representative_threads(
    threads: DataFrame, links: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the `match_date`, representative `thread` and `outcome` for each linked match.

    Post-match threads take priority over live threads, then the earliest is selected. Other flairs
    are ineligible. The outcome describes the effect on the match's discussion record.
    """
    priority = struct(col("flair") != POST_MATCH_FLAIR, "created_utc", "thread_id")
    best_thread_id = min_by(
        "thread_id", when(col("flair").isin(*MATCH_FLAIRS), priority)
    )
    selected_threads = (
        links.filter(col("match_id").isNotNull())
        .join(
            disable_broadcast(threads.select("thread_id", "flair", "created_utc")),
            "thread_id",
        )
        .groupBy("match_id")
        .agg(
            F.max("thread_date").alias("match_date"), best_thread_id.alias("thread_id")
        )
    )
    existing_records = threads_by_match(records).select(
        "match_id",
        col("threads.thread_id").alias("recorded_ids"),
        lit(True).alias("recorded"),
    )
    outcome = (
        when(col("thread_id").isNull(), "no_flair")
        .when(array_contains("recorded_ids", col("thread_id")), "known")
        .when(col("recorded"), "replaced")
        .otherwise("inserted")
    )
    thread_structs = threads.withColumnRenamed("flair", "thread_type").select(
        "thread_id", struct(*THREAD.names).alias("thread")
    )
    return (
        selected_threads.join(disable_broadcast(existing_records), "match_id", "left")
        .join(disable_broadcast(thread_structs), "thread_id", "left")
        .select("match_id", "match_date", outcome.alias("outcome"), "thread")
    )


@job
def link_recent_threads(workspace: Workspace, days: int = RECENT_DAYS) -> JobResult:
    """Link valid threads from the latest dates and return one row per linked match."""
    threads, dates = _read_recent_valid_threads(workspace, days)
    matches = flatten_matches(workspace.read_dates(MATCHES, dates))
    selections, counts = _write_discussion_records(
        workspace, threads, find_best_matches(threads, matches), matches
    )
    report = selections.select(
        "match_id",
        "match_date",
        "outcome",
        "thread.thread_id",
        "thread.thread_type",
        col("thread.comments.id").alias("comment_ids"),
    )
    return JobResult(report, counts)


@job
def link_all_threads(workspace: Workspace) -> JobResult:
    """Link valid threads from all dates and return counts per date."""
    latest_threads = get_latest_threads(workspace.input("forum_threads"))
    threads = _materialize_valid_threads(
        latest_threads, workspace.input("forum_comments")
    )
    matches = read_matches(workspace)
    links = materialize(find_best_matches(threads, matches))
    selections, counts = _write_discussion_records(workspace, threads, links, matches)
    thread_counts = links.groupBy("thread_date").agg(
        F.count("*").alias("thread_count"),
        count_if(isnull("match_id")).alias("unmatched"),
    )
    match_counts = selections.groupBy(col("match_date").alias("thread_date")).agg(
        *(
            count.alias(name)
            for name, count in value_count_exprs("outcome", OUTCOMES).items()
        )
    )
    report = thread_counts.join(match_counts, "thread_date", "left").fillna(
        0, list(OUTCOMES)
    )
    return JobResult(report, counts)


def _materialize_valid_threads(threads: DataFrame, comments: DataFrame) -> DataFrame:
    return materialize(validate_threads(threads, comments).filter("is_valid"))


def _read_recent_valid_threads(
    workspace: Workspace, days: int
) -> tuple[DataFrame, list]:
    """Return valid threads from the latest `days` dates that have any, along with those dates.

    Dates are found without reading text columns, and only the text and comments of recent threads
    are shuffled. The lookback window grows only if some of the latest dates have no valid thread.
    """
    raw_threads = workspace.input("forum_threads")
    lookback = days
    while True:
        candidate_dates = find_latest_creation_dates(
            raw_threads, lookback, workspace.today
        )
        recent_threads = materialize(
            get_latest_threads_since(
                raw_threads, min(candidate_dates, default=date.max)
            )
        )
        comments = workspace.input("forum_comments").join(
            recent_threads, "thread_id", "semi"
        )
        valid_threads = _materialize_valid_threads(recent_threads, comments)
        dates = collect_latest_values(valid_threads, creation_date(), days)
        if len(dates) == days or len(candidate_dates) < lookback:
            return valid_threads.filter(creation_date().isin(dates)), dates
        lookback *= 8


def _write_discussion_records(
    workspace: Workspace, threads: DataFrame, links: DataFrame, matches: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Upsert a validated single-thread record for each match whose selected thread is new."""
    store = workspace.table(DISCUSSION_STORE)
    selections, outcome_counts = materialize_with_metrics(
        select_representative_threads(threads, links, store.read()),
        **value_count_exprs("outcome", OUTCOMES)
    )
    records = (
        selections.filter(col("outcome").isin("inserted", "replaced"))
        .join(disable_broadcast(matches.drop("match_date")), "match_id")
        .withColumns(
            {name: col(name).cast("string") for name in ("match_id", "match_date")}
        )
        .withColumn("threads", array("thread"))
        .select(*DISCUSSION.names)
    )
    valid_records = audit_records(
        records, matches, col("match_id").cast("bigint")
    ).filter("is_valid")
    processed = store.upsert(valid_records.select(*DISCUSSION.names))
    skipped = sum(outcome_counts.values()) - processed
    return selections, {**outcome_counts, "processed": processed, "skipped": skipped}
