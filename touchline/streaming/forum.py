"""Forum streaming jobs: comment rates and per-thread serving documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, struct, window

from touchline.discussions.threads import COMMENT_FIELDS, aggregate_top_comments
from touchline.functions.columns import fields, or_empty
from touchline.functions.times import from_epoch
from touchline.operators.keyed import deduplicate_stream
from touchline.sources.scratch import cached
from touchline.sources.table import MicroBatch
from touchline.streaming.runner import StreamSpec, TriggerConfig, run_streams
from touchline.workspace import JobResult, TableSpec, Workspace, job

WINDOW_DURATION = "5 minutes"

COMMENT_RATES = TableSpec.by_key_range(
    "live/comment_rates", "thread_id", "period_start"
)
THREAD_DOCUMENTS = TableSpec.by_key_range("live/thread_documents", "thread_id")


@job
def update_comment_rates(
    workspace: Workspace, pace: TriggerConfig = TriggerConfig()
) -> JobResult:
    """Upsert each thread's comment count and total score per five-minute tumbling window."""
    rates = (
        _read_deduplicated_comments(workspace, pace, "score", "created_utc")
        .filter("created_utc > 0")
        .withColumn("created_at", from_epoch("created_utc"))
        .groupBy(
            "thread_id",
            window("created_at", WINDOW_DURATION)["start"].alias("period_start"),
        )
        .agg(
            count("*").alias("comment_count"),
            expr("try_sum(zeroifnull(score)) AS score_sum"),
        )
    )
    table = workspace.table(COMMENT_RATES)
    counts = run_streams(
        workspace, pace, StreamSpec("comment_rates", rates, table.upsert)
    )
    return JobResult(table.read(), counts)


@job
def update_thread_documents(
    workspace: Workspace, pace: TriggerConfig = TriggerConfig()
) -> JobResult:
    """Upsert each thread's latest header, comment count and top ten comments.

    Comments are deduplicated in the stream. Each micro-batch is merged with the existing documents
    of the affected threads, so a thread's full comment history is never re-ranked.
    See `filter_servable_threads` for the rows returned.
    """
    headers = workspace.input_stream("forum_threads", pace.files_per_batch).select(
        "thread_id", struct("fetch_id", "title", "flair", "score").alias("header")
    )
    comments = _read_deduplicated_comments(workspace, pace, *COMMENT_FIELDS)
    table = workspace.table(THREAD_DOCUMENTS)

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch | None) -> int:
        with cached(batch_df) as updates:
            thread_ids = updates.select("thread_id").distinct()
            existing = table.lookup(thread_ids) if table.exists() else None
            return table.upsert(_merge_thread_documents(updates, existing), batch)

    update_stream = headers.unionByName(comments, allowMissingColumns=True)
    counts = run_streams(
        workspace, pace, StreamSpec("thread_documents", update_stream, upsert_batch)
    )
    return JobResult(filter_servable_threads(table.read()), counts)


def filter_servable_threads(documents: DataFrame) -> DataFrame:
    """Return the thread documents that have a header.

    Comments that arrive before their thread are buffered in a document with a null header.
    """
    return documents.filter(col("header").isNotNull()).select(
        "thread_id",
        *fields("header", "title", "flair", "score"),
        "comment_count",
        "comments",
    )


def _read_deduplicated_comments(
    workspace: Workspace, pace: TriggerConfig, *columns: str
) -> DataFrame:
    comments = workspace.input_stream("forum_comments", pace.files_per_batch)
    return deduplicate_stream(
        comments.select("thread_id", "comment_id", *columns), "comment_id"
    )


def _merge_thread_documents(
    updates: DataFrame, existing: DataFrame | None
) -> DataFrame:
    is_comment = "comment_id IS NOT NULL"
    partial_counts = updates.selectExpr(
        "thread_id", "header", f"bigint({is_comment}) AS comment_count"
    )
    candidate_comments = updates.filter(is_comment).drop("header")
    if existing is not None:
        partial_counts = partial_counts.unionByName(existing.drop("comments"))
        existing_comments = existing.select("thread_id", inline("comments"))
        candidate_comments = candidate_comments.unionByName(
            existing_comments.withColumnRenamed("id", "comment_id")
        )
    return (
        partial_counts.groupBy("thread_id")
        .agg(
            F.max("header").alias("header"),
            F.sum("comment_count").alias("comment_count"),
        )
        .join(aggregate_top_comments(candidate_comments), "thread_id", "left")
        .withColumn("comments", or_empty("comments"))
    )
