"""Load fetched league documents into the league and team dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, struct

from touchline.functions.columns import fields
from touchline.functions.times import parse_date
from touchline.leagues.rules import LEAGUE_RULES
from touchline.leagues.stadiums import geocode_stadiums
from touchline.operators.keyed import (
    filter_new_keys,
    value_count_exprs,
    get_latest_per_key,
)
from touchline.operators.validation import (
    BatchValidationResult,
    check,
    validate_batch,
    passes_rules,
)
from touchline.sources.schemas import FETCH_ORDER
from touchline.sources.scratch import materialize, materialize_with_metrics
from touchline.workspace import JobResult, TableSpec, Workspace, job

LEAGUES = TableSpec(
    "dimensions/leagues",
    key=("id",),
    initial=lambda workspace: build_league_dimension(
        workspace.input("league_feed")
    ).limit(0),
)
TEAMS = TableSpec(
    "dimensions/teams",
    key=("id",),
    initial=lambda workspace: workspace.input("stored_teams"),
)
REJECTED_LEAGUES = TableSpec("rejected/leagues", key=("fetch_id",))


def get_latest_valid_leagues(feed: DataFrame, *columns: str) -> DataFrame:
    """Return `id` and the given columns from each league's latest valid document."""
    valid_docs = feed.filter(passes_rules(LEAGUE_RULES)).select(
        "id", *columns, *FETCH_ORDER
    )
    return get_latest_per_key(valid_docs, ["id"], FETCH_ORDER).drop(*FETCH_ORDER)


def build_league_dimension(feed: DataFrame) -> DataFrame:
    """Build the league dimension from the feed."""
    return get_latest_valid_leagues(
        feed, "name", "code", "emblem", "current_season"
    ).select(
        "id",
        "name",
        "code",
        col("emblem").alias("logo"),
        parse_date("current_season.start_date").alias("current_season_start_date"),
        parse_date("current_season.end_date").alias("current_season_end_date"),
        col("current_season.current_matchday").alias("current_season_matchday"),
    )


def get_latest_listed_teams(feed: DataFrame) -> DataFrame:
    """Return each team's latest listing in a valid league document, without its postal address."""
    listings = (
        feed.filter(passes_rules(LEAGUE_RULES))
        .select("*", posexplode("teams").alias("place", "team"))
        .select(
            *fields("team", "id", "name", "tla", "venue", logo="crest"),
            col("id").alias("league_id"),
            col("code").alias("league_code"),
            struct(*FETCH_ORDER, "place").alias("recency"),
        )
    )
    return get_latest_per_key(listings, ["id"], ["recency"]).drop("recency")


def merge_teams(
    existing: DataFrame, incoming: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Merge incoming teams into the existing dimension, tagging each row with its `outcome`.

    Existing teams keep their stored address, even if it is missing. Only new teams are geocoded.
    """
    new_teams = filter_new_keys(incoming, existing, ["id"])
    teams_by_outcome = {
        "kept": filter_new_keys(existing, incoming, ["id"]),
        "replaced": incoming.join(existing.select("id", "address"), "id"),
        "inserted": new_teams.join(geocode_stadiums(new_teams, geocodes), "id"),
    }
    unchanged, replaced, inserted = (
        df.select(*existing.columns, lit(outcome).alias("outcome"))
        for outcome, df in teams_by_outcome.items()
    )
    return unchanged.union(replaced).union(inserted)


@job
def load_leagues(workspace: Workspace) -> JobResult:
    """Upsert the fetched leagues into the league dimension."""
    feed = workspace.input("league_feed")
    leagues = workspace.table(LEAGUES)
    validation = _validate_feed_batch(workspace, feed)
    if validation.aborted:
        return JobResult(leagues.read().limit(0), validation.counts, "aborted")
    loaded_count = leagues.upsert(build_league_dimension(feed))
    return JobResult(leagues.read(), {**validation.counts, "loaded": loaded_count})


@job
def load_teams(workspace: Workspace) -> JobResult:
    """Upsert the teams listed in the feed into the team dimension."""
    feed = workspace.input("league_feed")
    teams = workspace.table(TEAMS)
    validation = _validate_feed_batch(workspace, feed)
    if validation.aborted:
        unchanged = teams.read().withColumn("outcome", lit("kept"))
        return JobResult(unchanged, validation.counts, "aborted")
    merged, outcome_counts = materialize_with_metrics(
        merge_teams(
            teams.read(),
            materialize(get_latest_listed_teams(feed)),
            workspace.input("geocodes"),
        ),
        **value_count_exprs("outcome", ["inserted", "replaced", "kept"]),
    )
    teams.replace(merged.drop("outcome"))
    return JobResult(merged, {**validation.counts, **outcome_counts})


def _validate_feed_batch(
    workspace: Workspace, feed: DataFrame
) -> BatchValidationResult:
    """Validate the feed as one batch and quarantine invalid documents unless the load aborts."""
    checked_docs = check(feed, LEAGUE_RULES)
    validation = validate_batch(checked_docs, "fetch_id")
    if validation.invalid and not validation.aborted:
        workspace.table(REJECTED_LEAGUES).insert_absent(
            checked_docs.filter(~col("is_valid"))
        )
    return validation
