"""Version history and data quality reports derived from match feed deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from touchline.functions.times import parse_instant, to_utc_date
from touchline.matches.processed import MATCH_DURATION
from touchline.matches.rules import FINAL_STATUSES, MATCH_RULES
from touchline.operators.keyed import filter_new_keys
from touchline.operators.sequences import collapse_runs
from touchline.operators.validation import check, passes_rules, summarize_batches
from touchline.sources.schemas import FETCH_ORDER, MATCH


def deduplicate_versions(feed: DataFrame) -> DataFrame:
    """Return one row per distinct document, with its delivery count and first and last seen times.

    Documents are compared by a SHA-256 digest of all their values, so only 32 bytes are shuffled
    instead of the full document.
    """
    digest = unhex(sha2(to_json(struct(*MATCH.names)), 256))
    return (
        feed.groupBy(digest.alias("digest"), "id", "status")
        .agg(
            F.min("fetch_id").alias("first_fetch_id"),
            count_distinct("fetch_id").alias("deliveries"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .select(
            "first_fetch_id", "id", "status", "deliveries", "first_seen", "last_seen"
        )
    )


def status_history(feed: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of each match's reported status and kickoff."""
    states = (
        feed.filter(passes_rules(MATCH_RULES))
        .select(
            "id", *FETCH_ORDER, "status", parse_instant("utc_date").alias("kickoff")
        )
        .distinct()
    )
    return collapse_runs(states, ["id"], FETCH_ORDER, ["status", "kickoff"]).select(
        "id",
        col("run_number").cast("int").alias("period_number"),
        "status",
        "kickoff",
        col("run_start").alias("valid_from"),
        col("next_start").alias("valid_to"),
        col("row_count").alias("deliveries"),
    )


def evaluate_daily_quality_gate(feed: DataFrame) -> DataFrame:
    """Report whether each daily batch's error rate would abort a load, with an error summary."""
    validated = (
        check(feed, MATCH_RULES)
        .select(*FETCH_ORDER, "is_valid", "errors")
        .distinct()
        .withColumn("batch_date", to_utc_date("fetched_at"))
    )
    summary = summarize_batches(validated, "batch_date", "fetch_id", FETCH_ORDER)
    return summary.withColumnRenamed("sample_ids", "sample_fetch_ids")


def missing_results(
    feed: DataFrame, stored_matches: DataFrame, now: datetime
) -> DataFrame:
    """Find matches missing from the store that should have ended, based on their latest delivery.

    The `reason` is `not_loaded` if a valid final version was delivered, `rejected` if only invalid
    ones were, and `no_result` if the source has sent none.
    """
    is_final = col("status").isin(*FINAL_STATUSES)
    match_details = struct(
        col("competition.id").alias("competition_id"), "status", "utc_date"
    )
    expected_matches = (
        feed.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            max_by(match_details, struct(*FETCH_ORDER)).alias("latest"),
            bool_or(when(is_final, passes_rules(MATCH_RULES))).alias("loadable"),
        )
        .withColumn("kickoff", parse_instant("latest.utc_date"))
        .filter(col("kickoff") <= now - MATCH_DURATION)
    )
    return filter_new_keys(expected_matches, stored_matches, ["id"]).selectExpr(
        "id AS match_id",
        "latest.competition_id",
        "kickoff",
        "latest.status",
        "CASE loadable WHEN true THEN 'not_loaded' WHEN false THEN 'rejected'"
        " ELSE 'no_result' END AS reason",
    )
