"""Flatten the team entries nested in a standings document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    flatten,
    lit,
    posexplode,
    struct,
    transform,
)

from touchline.functions.columns import ColumnOrName, to_column, fields, or_empty
from touchline.sources.schemas import TABLE_ENTRY

OVERALL_STANDING_TYPE = "TOTAL"


def group_type(group: Column) -> Column:
    """Return the group's standing type, defaulting to the overall type when null."""
    return coalesce(group["type"], lit(OVERALL_STANDING_TYPE))


def flatten_entries(groups: ColumnOrName) -> Column:
    """Flatten the entries of all groups into one array, in document order."""
    return or_empty(flatten(array_compact(to_column(groups)["entries"])))


def flatten_entries_of_type(groups: ColumnOrName, standing_type: Column) -> Column:
    """Flatten the entries of the groups with the given standing type."""
    return flatten_entries(
        F.filter(groups, lambda group: group_type(group) == standing_type)
    )


def flatten_entries_with_index(groups: ColumnOrName, *shared: ColumnOrName) -> Column:
    """Flatten entries, adding `group_index`, `entry_index`, `standing_type` and `shared` columns."""

    def index_group_entries(group: Column, group_index: Column) -> Column:
        return transform(
            or_empty(group["entries"]),
            lambda entry, entry_index: struct(
                group_index.alias("group_index"),
                entry_index.alias("entry_index"),
                *shared,
                group_type(group).alias("standing_type"),
                *fields(entry, *TABLE_ENTRY.names),
            ),
        )

    return flatten(transform(or_empty(groups), index_group_entries))


def explode_overall_entries(documents: DataFrame) -> DataFrame:
    """Return one row per overall standings entry with a team id; `place` is its document order."""
    entries = posexplode(
        flatten_entries_of_type("standings", lit(OVERALL_STANDING_TYPE))
    ).alias("place", "entry")
    return (
        documents.select("*", entries)
        .select(
            "fetch_date",
            "competition_id",
            col("season.id").alias("season_id"),
            col("entry.team.id").alias("team_id"),
            "place",
            *fields("entry", "position", "form", "played_games", "points"),
        )
        .filter(col("team_id").isNotNull())
    )
