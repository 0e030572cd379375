"""Standings query entry points that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.matches.processed import read_matches
from touchline.operators.nesting import split_struct_array
from touchline.standings import history, processed, store
from touchline.workspace import Workspace


def pending_standings_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the match dates whose standings still need to be fetched, ranked newest first."""
    workspace = Workspace.scratch(spark, sf_dir)
    stored_standings = workspace.read(store.STANDINGS_STORE)
    return store.find_pending_dates(
        read_matches(workspace), stored_standings, workspace.today
    )


def standings_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the standings files for pending dates and return each file's outcome."""
    return store.ingest_standings(Workspace.scratch(spark, sf_dir)).rows


def standings_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the processed standings with team details split into a separate `teams` array."""
    tables = processed.transform_standings(Workspace.scratch(spark, sf_dir)).rows
    return split_struct_array(
        tables, "standings", "teams", processed.TEAM_DETAIL_COLUMNS
    )


def team_form_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both teams' latest published form and position before each match."""
    workspace = Workspace.scratch(spark, sf_dir)
    return history.get_pre_match_form(
        read_matches(workspace), workspace.read(store.STANDINGS_STORE)
    )


def position_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each team's position changes between consecutive standings in a season."""
    return history.position_moves(
        Workspace.scratch(spark, sf_dir).read(store.STANDINGS_STORE)
    )
