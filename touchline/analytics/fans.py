"""Fan activity metrics: distinct authors, comment volume and timing, and frequent terms."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    bitwise_not,
    broadcast,
    col,
    count,
    count_distinct,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    median,
    min_by,
    struct,
    trunc,
    try_add,
    try_sum,
    when,
    zeroifnull,
)

from touchline.analytics.results import unpivot_team_results
from touchline.discussions.records import threads_by_match
from touchline.discussions.threads import creation_date
from touchline.functions.columns import has_elements
from touchline.functions.text import extract_letter_tokens
from touchline.functions.times import from_epoch, is_within_interval
from touchline.matches.processed import MATCH_DURATION
from touchline.operators.frames import create_single_row_df
from touchline.operators.joins import lookup_join, disable_broadcast

# Sentinel author value for comments from deleted accounts.
DELETED_AUTHOR = "None"

# 2^14 registers per sketch give a standard error of about 0.8%.
SKETCH_PRECISION = 14

MIN_TERM_LENGTH = 4
# A term is frequent if its share of the month's tokens is at least 1 / this value.
INVERSE_MIN_TERM_FREQUENCY = 200


def author_or_null() -> Column:
    """Return the comment's author, or null if the author is empty or deleted."""
    return when(~col("author").isin("", DELETED_AUTHOR), col("author"))


def deduplicate_timed_comments(
    comments: DataFrame, *columns: str, by_sorting: bool = False
) -> DataFrame:
    """Select distinct `comment_id`, `created_utc` and `columns` where the timestamp is positive.

    Without a shuffle between its partial and final aggregates, `distinct` holds two hash tables
    in the same task. `by_sorting` uses a single sort instead.
    """
    timestamped = comments.filter(col("created_utc") > 0).select(
        "comment_id", "created_utc", *columns
    )
    if not by_sorting:
        return timestamped.distinct()
    row_number = F.row_number().over(
        Window.partitionBy(*timestamped.columns).orderBy("comment_id")
    )
    return timestamped.withColumn("copy", row_number).filter("copy = 1").drop("copy")


def aggregate_activity_by_phase(
    comments: DataFrame, links: DataFrame, matches: DataFrame
) -> DataFrame:
    """Aggregate comments, fans and scores before, during and after each match, across its threads.

    Duplicate comments share a thread, so deduplicating after the join reuses its partitioning.
    An extra shuffle is needed only if a skewed thread was split across tasks.
    """
    # Number duplicate match rows so that each one counts and survives comment deduplication.
    row_number = F.row_number().over(Window.partitionBy("match_id").orderBy("kickoff"))
    numbered = matches.select("match_id", "kickoff", row_number.alias("listing"))
    kickoffs = lookup_join(
        links.select("thread_id", "match_id"), disable_broadcast(numbered), "match_id"
    )
    # A shuffle hash join hashes only each task's threads and avoids sorting the comments twice.
    linked = comments.join(kickoffs.hint("shuffle_hash"), "thread_id")
    created_at = from_epoch("created_utc")
    phase = (
        when(created_at < col("kickoff"), "before")
        .when(is_within_interval(created_at, "kickoff", MATCH_DURATION), "during")
        .otherwise("after")
    )
    return (
        deduplicate_timed_comments(
            linked, *kickoffs.columns, "author", "score", by_sorting=True
        )
        .groupBy("match_id", phase.alias("phase"))
        .agg(
            count("*").alias("comment_count"),
            count_distinct(author_or_null()).alias("fan_count"),
            try_sum(zeroifnull("score")).alias("score_sum"),
        )
    )


def aggregate_comment_volume_by_result(
    games: DataFrame, records: DataFrame
) -> DataFrame:
    """Aggregate comment volume by team and outcome (win, draw or loss).

    The median is exact. It is computed from counts per distinct volume, merged across tasks.
    """
    counts = array_compact("threads.num_comments")
    volume = aggregate(counts, lit(0).cast("bigint"), lambda acc, n: try_add(acc, n))
    volumes = (
        threads_by_match(records)
        .filter(has_elements("threads.num_comments"))
        .select("match_id", volume.alias("volume"))
    )
    volume_desc_key = struct(bitwise_not("volume"), "match_id")
    return (
        unpivot_team_results(games.join(volumes, "match_id"))
        .groupBy("team_id", "outcome")
        .agg(
            count("*").alias("match_count"),
            avg("volume").alias("mean_volume"),
            median("volume").alias("median_volume"),
            min_by("match_id", volume_desc_key).alias("busiest_match_id"),
        )
    )


def estimate_distinct_fans(comments: DataFrame) -> DataFrame:
    """Estimate distinct fans per day, per month and overall in a single pass.

    Daily HyperLogLog sketches are merged to produce the monthly and overall estimates.
    """
    daily_sketches = (
        comments.filter((col("created_utc") > 0) & author_or_null().isNotNull())
        .groupBy(creation_date().alias("day"))
        .agg(hll_sketch_agg("author", SKETCH_PRECISION).alias("sketch"))
    )
    spans = "stack(3, 'day', string(day), 'month', left(string(day), 7), 'all', 'all')"
    overall = create_single_row_df(comments.sparkSession, grain="all", span="all")
    return (
        daily_sketches.selectExpr(f"{spans} AS (grain, span)", "sketch")
        .filter(col("span").isNotNull())
        .unionByName(overall, allowMissingColumns=True)
        .groupBy("grain", "span")
        .agg(hll_sketch_estimate(hll_union_agg("sketch", True)).alias("fan_estimate"))
    )


def find_frequent_terms(comments: DataFrame) -> DataFrame:
    """Find the terms that meet the frequency threshold in each month's comments.

    Partial aggregation shuffles only one row per task, month and term. That is cheap enough to
    compute `count_estimate` exactly.
    """
    counts = (
        deduplicate_timed_comments(comments, "body")
        .select(
            trunc(creation_date(), "month").alias("month_start"),
            extract_letter_tokens("body", MIN_TERM_LENGTH).alias("terms"),
        )
        .select("month_start", explode_outer("terms").alias("term"))
        .dropna()
        .groupBy("month_start", "term")
        .agg(count("*").alias("count_estimate"))
    )
    totals = counts.groupBy("month_start").agg(
        F.sum("count_estimate").alias("term_total")
    )
    is_frequent = col("count_estimate") * INVERSE_MIN_TERM_FREQUENCY >= col(
        "term_total"
    )
    # The totals have one row per month, so they are small enough to broadcast.
    return counts.join(broadcast(totals), "month_start").filter(is_frequent)
