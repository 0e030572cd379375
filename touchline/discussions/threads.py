"""Thread deduplication, top comments, and daily ingestion of match threads."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    lit,
    reverse,
    struct,
    try_subtract,
)

from touchline.functions.columns import collect_sorted, or_empty
from touchline.functions.numbers import finite_sql
from touchline.functions.times import (
    LAST_EPOCH_SECOND,
    SECONDS_PER_DAY,
    from_epoch,
    to_utc_date,
)
from touchline.matches.processed import read_matches
from touchline.operators.field_rules import (
    min_value_rule,
    child_patterns,
    between,
    required,
)
from touchline.operators.joins import disable_broadcast
from touchline.operators.keyed import (
    filter_new_keys,
    get_latest_per_key,
    collect_latest_values,
    get_top_n_per_key,
)
from touchline.operators.validation import Rules, check, missing
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.workspace import JobResult, TableSpec, Workspace, job

# Forum flairs for live and post-match threads.
LIVE_FLAIR = ":Match_thread:Match Thread"
POST_MATCH_FLAIR = "Post Match Thread"
MATCH_FLAIRS = (LIVE_FLAIR, POST_MATCH_FLAIR)

TOP_COMMENTS_LIMIT = 10
COMMENT_FIELDS = ("body", "score", "author", "created_utc")

_EPOCH = date(1970, 1, 1)

DAILY_THREADS = TableSpec("stores/daily_threads", partition_by=("thread_date",))

# Row-level rules for a thread and its top `comments`. Lower-ranked comments are not validated.
THREAD_RULES: Rules = {
    "required": missing("title", "created_utc", "score", "num_comments"),
    "created": "created_utc <= 0",
    "num_comments": "num_comments < 0",
    "upvote_ratio": f"{finite_sql('upvote_ratio')} NOT BETWEEN 0 AND 1",
    "comment": f"""
        exists(comments, top ->
            {missing("top.body", "top.score", "top.created_utc")} OR top.created_utc <= 0)""",
}

# Field-level equivalents of `THREAD_RULES`.
THREAD_FIELD_RULES = (
    required("title", "created_utc", "score", "num_comments"),
    min_value_rule("created", 1, "created_utc"),
    min_value_rule("num_comments", 0, "num_comments"),
    between("upvote_ratio", 0, 1, "upvote_ratio"),
    required(
        *child_patterns("comments[]", "body", "score", "created_utc"), name="comment"
    ),
    min_value_rule("comment", 1, "comments[].created_utc"),
)


def creation_date() -> Column:
    """Return the UTC date of a thread's or comment's `created_utc`."""
    return to_utc_date(from_epoch("created_utc"))


def get_latest_threads(fetches: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each thread."""
    return get_latest_per_key(fetches, ["thread_id"], ["fetch_id"])


def created_since(start_date: date) -> Column:
    """Build a filter for rows created on or after `start_date`.

    Literal bounds on `created_utc` allow predicate pushdown.
    """
    start_epoch = (start_date - _EPOCH).days * SECONDS_PER_DAY
    return col("created_utc").between(start_epoch, LAST_EPOCH_SECOND)


def find_latest_creation_dates(posts: DataFrame, limit: int, today: date) -> list[date]:
    """Return up to `limit` of the latest creation dates since 1970, newest first.

    The lookback window from `today` grows eightfold until enough dates are found, so older row
    groups can be skipped using their statistics.
    """
    lookback_days = limit
    while True:
        start_date = today - timedelta(days=min(lookback_days, (today - _EPOCH).days))
        dates = collect_latest_values(
            posts.filter(created_since(start_date)), creation_date(), limit
        )
        if len(dates) == limit or start_date == _EPOCH:
            return dates
        lookback_days *= 8


def get_latest_threads_since(fetches: DataFrame, start_date: date) -> DataFrame:
    """Return the rows of `get_latest_threads` created on or after `start_date`.

    A later fetch may backdate a thread, so `thread_id` and `fetch_id` of later fetches are also
    read to exclude superseded versions.
    """
    recent_threads, metrics = materialize_with_metrics(
        get_latest_threads(fetches.filter(created_since(start_date))),
        first=F.min("fetch_id"),
    )
    later_fetches = fetches.filter(col("fetch_id") >= metrics["first"]).join(
        recent_threads, "thread_id", "semi"
    )
    latest_fetch_ids = later_fetches.groupBy("thread_id").agg(
        F.max("fetch_id").alias("fetch_id")
    )
    return recent_threads.join(latest_fetch_ids, ["thread_id", "fetch_id"], "semi")


def top_comments(comments: DataFrame, limit: int = TOP_COMMENTS_LIMIT) -> DataFrame:
    """Return each thread's highest-scoring distinct comments with their `comment_rank`.

    Duplicates share a rank, so they can be dropped after the limit without an extra shuffle.
    """
    order_by = [desc_nulls_last("score"), "comment_id"]
    ranked = get_top_n_per_key(comments, ["thread_id"], order_by, limit, "comment_rank")
    return ranked.select(
        "thread_id", "comment_rank", "comment_id", *COMMENT_FIELDS
    ).distinct()


def aggregate_top_comments(comments: DataFrame) -> DataFrame:
    """Collect each thread's `top_comments` into a `comments` array ordered by rank."""
    comment = struct(col("comment_id").alias("id"), *COMMENT_FIELDS)
    sorted_comments = collect_sorted(comment, "comment_rank").alias("comments")
    return top_comments(comments).groupBy("thread_id").agg(sorted_comments)


def validate_threads(threads: DataFrame, comments: DataFrame) -> DataFrame:
    """Validate deduplicated threads, adding their top `comments`, `is_valid` and `errors`."""
    joined = threads.join(
        disable_broadcast(aggregate_top_comments(comments)), "thread_id", "left"
    )
    return check(joined.withColumn("comments", or_empty("comments")), THREAD_RULES)


def select_threads_on_dates(threads: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the match threads created on the given dates, adding `thread_date`.

    `dates` holds distinct calendar dates, so it is small enough to broadcast. Both day boundaries
    are inclusive, so a thread created exactly at midnight also belongs to the previous day.
    """
    created_utc = col("created_utc")
    candidate_dates = array(
        creation_date(), to_utc_date(from_epoch(try_subtract(created_utc, lit(1))))
    )
    return (
        threads.filter(col("flair").isin(*MATCH_FLAIRS))
        .withColumn("thread_date", explode(array_distinct(candidate_dates)))
        .join(broadcast(dates), "thread_date", "semi")
    )


def summarize_daily_threads(daily_threads: DataFrame) -> DataFrame:
    """Aggregate counts and thread IDs by date, ordering live threads first, then newest first."""
    sort_keys = col("flair") == LIVE_FLAIR, "created_utc", "thread_id"
    return daily_threads.groupBy("thread_date").agg(
        count("*").alias("thread_count"),
        reverse(collect_sorted("thread_id", *sort_keys)).alias("thread_ids"),
        F.sum(array_size("comments")).alias("comment_count"),
    )


@job
def ingest_threads(workspace: Workspace) -> JobResult:
    """Append the valid match threads for each match date that has none stored yet.

    Each date is stored as a table partition with one row per thread, so a high-volume date can be
    written by many tasks in parallel.
    """
    table = workspace.table(DAILY_THREADS)
    dates = (
        read_matches(workspace)
        .select(col("match_date").alias("thread_date"))
        .distinct()
    )
    if table.exists():
        dates = filter_new_keys(
            dates, table.read().select("thread_date").distinct(), ["thread_date"]
        )
    latest_threads = get_latest_threads(workspace.input("forum_threads"))
    threads = materialize(select_threads_on_dates(latest_threads, dates))
    comments = workspace.input("forum_comments").join(threads, "thread_id", "semi")
    validated, metrics = materialize_with_metrics(
        validate_threads(threads, comments), invalid=count_if(~col("is_valid"))
    )
    valid = validated.filter("is_valid").drop("is_valid", "errors")
    return JobResult(
        summarize_daily_threads(valid), {**metrics, "written": table.append(valid)}
    )
