"""Incrementally apply late and corrected results to the affected date partitions of the outputs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, zeroifnull

from touchline.functions.times import to_utc_date
from touchline.matches.processed import (
    MATCHES,
    flatten_matches,
    process_matches,
    transform_matches,
)
from touchline.matches.store import MATCH_STORE, merge_corrections
from touchline.serving.documents import (
    MATCH_DOCUMENTS,
    upsert_match_documents,
    sync_match_documents,
)
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.weather.processed import (
    MATCH_WEATHER,
    build_match_weather,
    transform_weather,
)
from touchline.weather.store import WEATHER_STORE
from touchline.workspace import JobResult, Workspace, job

_COUNT_COLUMNS = (
    "inserted",
    "updated",
    "moved_out",
    "match_rows",
    "weather_rows",
    "served_goals",
)


def find_unprocessed_changes(stored: DataFrame, processed: DataFrame) -> DataFrame:
    """Return stored matches that are missing from the processed table (`is_new`) or have changed.

    Each row has the `match_id`, the current `match_date`, and the `former_date` it was processed under.
    """
    version = "struct(last_updated, match_date)"
    current = process_matches(stored).selectExpr("id", f"{version} AS now")
    return (
        current.join(processed.selectExpr("id", f"{version} AS former"), "id", "left")
        .filter("NOT now <=> former")
        .selectExpr(
            "id AS match_id",
            "former IS NULL AS is_new",
            "now.match_date",
            "former.match_date AS former_date",
        )
    )


@job
def refresh_corrections(
    workspace: Workspace, leagues: DataFrame | None = None
) -> JobResult:
    """Merge corrections into the match store, then update processed matches, weather and documents.

    The result is equivalent to a full rebuild, but only the old and new date partitions of changed
    matches are rewritten, and only their documents get a new timestamp. Outputs that have never
    been written are built first. `leagues` overrides the league dimension.

    Pending changes are found by comparing the store with the processed matches. That table is
    written last, so an interrupted run resumes without a checkpoint and reruns are idempotent.
    """
    _build_missing_outputs(workspace, leagues)
    merge_corrections(workspace)
    changes, counts = materialize_with_metrics(
        find_unprocessed_changes(workspace.read(MATCH_STORE), workspace.read(MATCHES)),
        inserted=count_if("is_new"),
        updated=count_if(~col("is_new")),
    )
    if any(counts.values()):
        counts |= _rewrite_dates(workspace, changes, leagues)
    return JobResult(_build_correction_report(workspace, changes), counts)


def _build_missing_outputs(workspace: Workspace, leagues: DataFrame | None) -> None:
    for spec, build in (
        (MATCHES, transform_matches),
        (MATCH_WEATHER, transform_weather),
    ):
        if not workspace.table(spec).is_written():
            build(workspace)
    if not workspace.table(MATCH_DOCUMENTS).is_written():
        sync_match_documents(workspace, leagues)


def _rewrite_dates(
    workspace: Workspace, changes: DataFrame, leagues: DataFrame | None
) -> dict:
    store, processed, weather = map(
        workspace.table, (MATCH_STORE, MATCHES, MATCH_WEATHER)
    )
    previous_dates = changes.filter("NOT is_new").selectExpr(
        "former_date AS match_date"
    )
    affected_partitions = processed.partitions_of(
        changes.select("match_date").union(previous_dates)
    )
    # An interrupted run may have written a match's weather to a date the match has since moved from.
    dates = sorted({*affected_partitions, *weather.holding(changes)})

    processed_df = materialize(process_matches(store.read(dates)))
    matches = flatten_matches(processed_df)
    weather.replace_partitions(
        build_match_weather(workspace.read(WEATHER_STORE), matches), dates
    )
    changed_matches = matches.join(changes, "match_id", "semi")
    upsert_counts = upsert_match_documents(
        workspace, changed_matches, weather.read(dates), leagues
    ).counts
    processed.replace_partitions(processed_df, dates)
    return {"dates": len(dates), **upsert_counts}


def _build_correction_report(workspace: Workspace, changes: DataFrame) -> DataFrame:
    """Return change counts and current output totals for each current or previous match date."""
    moved = changes.filter("NOT is_new AND NOT former_date <=> match_date")
    goals = expr(
        "bigint(zeroifnull(home_score)) + zeroifnull(away_score) AS served_goals"
    )
    metric_dfs = [
        changes.selectExpr(
            "match_date", "int(is_new) AS inserted", "int(NOT is_new) AS updated"
        ),
        moved.selectExpr("former_date AS match_date", "1 AS moved_out"),
        workspace.read(MATCHES).selectExpr("match_date", "1 AS match_rows"),
        workspace.read(MATCH_WEATHER).selectExpr("match_date", "1 AS weather_rows"),
        workspace.read(MATCH_DOCUMENTS).select(
            to_utc_date("kickoff").alias("match_date"), goals
        ),
    ]
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
        )
        .groupBy("match_date")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
        .selectExpr(
            "match_date",
            "inserted + updated + moved_out > 0 AS touched",
            *_COUNT_COLUMNS,
        )
    )
