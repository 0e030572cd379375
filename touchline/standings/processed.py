"""The processed standings table: one ordered league table per date, competition and type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    sort_array,
    struct,
    transform,
)

from touchline.functions.columns import collect_sorted, fields, has_elements
from touchline.sources.schemas import TABLE_ENTRY
from touchline.standings.entries import flatten_entries_of_type, group_type
from touchline.standings.store import STANDINGS_STORE
from touchline.workspace import (
    Dates,
    JobResult,
    TableSpec,
    Workspace,
    job,
    rebuild_table,
)

TEAM_DETAIL_COLUMNS = ("team_name", "team_short_name", "team_tla", "team_crest")

LEAGUE_TABLES = TableSpec(
    "processed/standings",
    partition_by=("fetch_date",),
    initial=lambda workspace: process_standings(workspace.read(STANDINGS_STORE)),
)


def process_standings(documents: DataFrame) -> DataFrame:
    """Merge each document's groups by type and sort the entries by position, then document order.

    A league table never spans documents, so no shuffle is needed.
    """
    non_empty_groups = F.filter(
        "standings", lambda group: has_elements(group["entries"])
    )
    standing_types = array_distinct(transform(non_empty_groups, group_type))
    sortable_entries = transform(
        flatten_entries_of_type("standings", col("standing_type")),
        lambda entry, index: struct(
            entry["position"], index, _flatten_entry(entry).alias("entry")
        ),
    )
    return documents.withColumn("standing_type", explode(standing_types)).select(
        *_table_header_columns(),
        sort_array(sortable_entries)["entry"].alias("standings"),
    )


def build_tables_from_entries(entries: DataFrame) -> DataFrame:
    """Aggregate entry rows into processed league tables, each of which may span several files."""
    sort_columns = "position", "file_path", "group_index", "entry_index"
    sorted_entries = collect_sorted(
        _flatten_entry(struct(*TABLE_ENTRY.names)), *sort_columns
    )
    return entries.groupBy(*_table_header_columns()).agg(
        sorted_entries.alias("standings")
    )


@job
def transform_standings(workspace: Workspace, dates: Dates = None) -> JobResult:
    """Rebuild the processed standings table from the store, optionally only for `dates`."""
    return rebuild_table(workspace, LEAGUE_TABLES, dates)


def _table_header_columns() -> list[Column | str]:
    return [
        "fetch_date",
        "competition_id",
        "standing_type",
        *fields("season", season_id="id", season_start_date="start_date"),
        *fields("season", season_end_date="end_date"),
        *fields("season", "current_matchday", season_winner="winner"),
    ]


def _flatten_entry(entry: Column) -> Column:
    team_fields = {
        name: name.removeprefix("team_") for name in ("team_id", *TEAM_DETAIL_COLUMNS)
    }
    return struct(
        *fields(entry, "position"),
        *fields(entry["team"], **team_fields),
        *fields(entry, "played_games", "form", "won", "draw", "lost", "points"),
        *fields(entry, "goals_for", "goals_against", "goal_difference"),
    )
