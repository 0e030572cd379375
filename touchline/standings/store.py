"""The standings store: one validated document per date and competition."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    date_add,
    desc,
    regexp_extract,
    row_number,
    when,
)

from touchline.functions.columns import ColumnOrName, to_column
from touchline.functions.numbers import parse_id
from touchline.functions.times import parse_date
from touchline.matches.processed import read_matches
from touchline.operators.keyed import (
    filter_new_keys,
    value_count_exprs,
    get_earliest_per_key,
)
from touchline.operators.validation import passes_rules
from touchline.sources.landing import (
    STANDINGS_FOLDER,
    decode_object,
    file_name,
    filter_json_files,
)
from touchline.sources.schemas import (
    INPUT_TABLES,
    SEASON,
    STANDINGS,
    TEAM,
    TEXT,
    extend_schema,
)
from touchline.sources.scratch import materialize_with_metrics
from touchline.standings.entries import flatten_entries
from touchline.standings.rules import STANDINGS_RULES
from touchline.workspace import JobResult, TableSpec, Workspace, job

STANDINGS_STORE = TableSpec(
    "stores/standings",
    key=("fetch_date", "competition_id"),
    initial=lambda workspace: workspace.input("standings_docs"),
)

SOURCE_STANDINGS = extend_schema(
    STANDINGS,
    season=extend_schema(SEASON, winner=TEAM),
    fetch_date=TEXT,
    competition_id=TEXT,
)


def decode_standings(text: ColumnOrName) -> Column:
    """Parse standings JSON with the source schema, returning null if it is not a JSON object."""
    return decode_object(text, SOURCE_STANDINGS, camel_case=True)


def with_winner_id(season: ColumnOrName) -> Column:
    """Replace a source season's `winner` struct with the winning team's ID."""
    season = to_column(season)
    return season.withField("winner", season["winner"]["id"])


def find_pending_dates(
    matches: DataFrame,
    stored_standings: DataFrame,
    today: date,
    refetch_today: bool = False,
) -> DataFrame:
    """Return match dates up to and including today with no stored standings, ranked newest first.

    `request_date` is the following day, so the fetched standings include the match date's games.
    With `refetch_today`, today stays pending because more of its games may still finish.
    """
    fetched_dates = stored_standings.select(
        col("fetch_date").alias("match_date")
    ).distinct()
    if refetch_today:
        fetched_dates = fetched_dates.filter(col("match_date") != today)
    match_dates = (
        matches.filter(col("match_date") <= today).select("match_date").distinct()
    )
    # An unpartitioned window is safe because there is only one row per date.
    newest_first = Window.orderBy(desc("match_date"))
    return filter_new_keys(match_dates, fetched_dates, ["match_date"]).select(
        "match_date",
        date_add("match_date", 1).alias("request_date"),
        row_number().over(newest_first).alias("work_rank"),
    )


def classify_responses(files: DataFrame, dates: DataFrame) -> DataFrame:
    """Decode and validate the standings files for the given match dates, adding an `outcome`."""
    date_str, competition_str = (
        regexp_extract("file_key", r"\A([^_]*)_(.*)\z", group) for group in (1, 2)
    )
    matching_files = (
        filter_json_files(files, STANDINGS_FOLDER)
        .withColumns(
            {
                "match_date": parse_date(date_str),
                "competition_id": parse_id(competition_str),
            }
        )
        .filter(col("competition_id").isNotNull())
        # Small enough to broadcast because there is only one row per date.
        .join(broadcast(dates), "match_date", "semi")
    )
    decoded = matching_files.select(
        "file_path",
        file_name().alias("file_name"),
        col("match_date").alias("fetch_date"),
        "competition_id",
        decode_standings("file_text").alias("document"),
    )
    outcome = (
        when(col("document").isNull(), "unreadable")
        .when(passes_rules(STANDINGS_RULES), "saved")
        .otherwise("invalid")
    )
    return (
        decoded.select("*", *(f"document.{name}" for name in STANDINGS.names))
        .withColumns({"season": with_winner_id("season"), "outcome": outcome})
        .drop("document")
    )


@job
def ingest_standings(workspace: Workspace) -> JobResult:
    """Ingest valid standings for match dates that are not yet in the store."""
    store = workspace.table(STANDINGS_STORE)
    pending_dates = find_pending_dates(
        read_matches(workspace), store.read(), workspace.today
    )
    responses, outcome_counts = materialize_with_metrics(
        classify_responses(workspace.landed(STANDINGS_FOLDER), pending_dates),
        **value_count_exprs("outcome", ["saved", "invalid", "unreadable"]),
    )
    is_saved = col("outcome") == "saved"
    documents = responses.filter(is_saved).select(*INPUT_TABLES["standings_docs"].names)
    store.append(get_earliest_per_key(documents, store.key, ["file_name"]))
    report = responses.select(
        "file_path",
        "fetch_date",
        "competition_id",
        "outcome",
        when(is_saved, col("season.id")).alias("season_id"),
        when(is_saved, col("season.winner")).alias("season_winner"),
        when(is_saved, array_size(flatten_entries("standings"))).alias("entry_count"),
    )
    return JobResult(report, outcome_counts)
