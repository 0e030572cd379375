"""The match store: one full document per match, partitioned by match date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from touchline.functions.columns import fields
from touchline.functions.times import parse_instant, to_utc_date
from touchline.matches.rules import FINAL_STATUSES, MATCH_RULES
from touchline.operators.keyed import (
    filter_new_keys,
    value_count_exprs,
    get_earliest_per_key,
    get_latest_per_key,
    upsert_by_key,
)
from touchline.operators.validation import check, validate_batch, passes_rules
from touchline.sources.schemas import FETCH_ORDER, MATCH
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.workspace import JobResult, TableSpec, Workspace, job

MATCH_STORE = TableSpec(
    "stores/matches",
    key=("id",),
    partition_by=("match_date",),
    initial=lambda workspace: to_store_schema(workspace.input("match_docs")),
)
REJECTED_MATCHES = TableSpec("rejected/matches", key=("fetch_id",))


def match_date() -> Column:
    """Return a document's UTC kickoff date."""
    return to_utc_date(parse_instant("utc_date")).alias("match_date")


def full_time_goals() -> list[Column]:
    """Extract `home_goals` and `away_goals` from a document's full-time score."""
    return fields("score.full_time", home_goals="home", away_goals="away")


def team_ids() -> list[Column]:
    """Extract `home_team_id` and `away_team_id` from a document."""
    return [
        *fields("home_team", home_team_id="id"),
        *fields("away_team", away_team_id="id"),
    ]


def version_order() -> list[Column | str]:
    """Return the sort keys for match versions.

    The source's update time comes first, so late-arriving stale data never replaces newer data.
    """
    return [parse_instant("last_updated"), *FETCH_ORDER]


def to_store_schema(documents: DataFrame) -> DataFrame:
    """Project documents to the match store schema."""
    return documents.selectExpr(*MATCH.names).withColumn("match_date", match_date())


@job
def ingest_matches(
    workspace: Workspace,
    first_date: date | None = None,
    last_date: date | None = None,
    competitions: Sequence[int] | None = None,
) -> JobResult:
    """Ingest the earliest valid delivery of each finished match not yet in the store.

    Optionally filter by an inclusive match date range and by competition.
    """
    store = workspace.table(MATCH_STORE)
    finished = workspace.input("match_feed").filter(col("status") == "FINISHED")
    if first_date:
        finished = finished.filter(match_date() >= first_date)
    if last_date:
        finished = finished.filter(match_date() <= last_date)
    if competitions is not None:
        finished = finished.filter(col("competition.id").isin(list(competitions)))
    candidates = filter_new_keys(finished, store.read(), ["id"]).distinct()
    validated = materialize(check(candidates, MATCH_RULES))
    batch_result = validate_batch(validated, "fetch_id")

    new_matches = get_earliest_per_key(
        validated.filter("is_valid"), ["id"], FETCH_ORDER
    )
    report = new_matches.select(
        "id", "fetch_id", "utc_date", *team_ids(), *full_time_goals()
    )
    if batch_result.aborted:
        return JobResult(report.limit(0), batch_result.counts, "aborted")
    workspace.table(REJECTED_MATCHES).insert_absent(validated.filter(~col("is_valid")))
    # Null out the season winner: it is decided later and would differ across a season's matches.
    null_winner = lit(None).cast(MATCH["season"].dataType["winner"].dataType)
    documents = new_matches.withColumn(
        "season", col("season").withField("winner", null_winner)
    )
    return JobResult(
        report,
        {**batch_result.counts, "landed": store.append(to_store_schema(documents))},
    )


def find_upserts(stored_matches: DataFrame, feed: DataFrame) -> DataFrame:
    """Find the latest valid final version of each new (`inserted`) or stale (`updated`) match."""
    final_versions = feed.filter(
        col("status").isin(*FINAL_STATUSES) & passes_rules(MATCH_RULES)
    )
    stored_versions = stored_matches.select(
        "id", struct(parse_instant("last_updated")).alias("stored_version")
    )
    is_new = col("stored_version").isNull()
    # Wrapping the timestamp in a struct makes null compare as the oldest value.
    is_newer = struct(parse_instant("last_updated")) > col("stored_version")
    return (
        get_latest_per_key(final_versions, ["id"], version_order())
        .join(stored_versions, "id", "left")
        .filter(is_new | is_newer)
        .select(
            *MATCH.names, when(is_new, "inserted").otherwise("updated").alias("outcome")
        )
    )


@job
def merge_corrections(workspace: Workspace) -> JobResult:
    """Upsert the source's latest final version of each match into the store."""
    store = workspace.table(MATCH_STORE)
    changes, outcome_counts = materialize_with_metrics(
        find_upserts(store.read(), workspace.input("match_feed")),
        **value_count_exprs("outcome", ["inserted", "updated"]),
    )
    store.upsert(to_store_schema(changes))
    stored_matches = store.read().select(*MATCH.names, lit("kept").alias("outcome"))
    report = upsert_by_key(stored_matches, changes, ["id"]).select(
        "id",
        "outcome",
        "status",
        parse_instant("last_updated").alias("last_updated"),
        *full_time_goals(),
    )
    return JobResult(report, outcome_counts)
