"""Entry points for running match queries against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.matches import deliveries, processed, store
from touchline.workspace import Workspace


def match_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the full feed and return the finished matches added to the store."""
    return store.ingest_matches(Workspace.scratch(spark, sf_dir)).rows


def match_corrections_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge source corrections and return the stored matches with each row's merge outcome."""
    return store.merge_corrections(Workspace.scratch(spark, sf_dir)).rows


def matches_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the processed match table and return the written rows."""
    return processed.transform_matches(Workspace.scratch(spark, sf_dir)).rows


def match_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct match document versions in the feed."""
    return deliveries.deduplicate_versions(
        Workspace.scratch(spark, sf_dir).input("match_feed")
    )


def match_status_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the history of status and kickoff changes for each match."""
    return deliveries.status_history(
        Workspace.scratch(spark, sf_dir).input("match_feed")
    )


def match_batch_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each daily batch's error rate, quality gate result and human-readable summary."""
    return deliveries.evaluate_daily_quality_gate(
        Workspace.scratch(spark, sf_dir).input("match_feed")
    )


def missing_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return matches that should have ended but are missing from the store, with the reason."""
    workspace = Workspace.scratch(spark, sf_dir)
    stored_matches = workspace.read(store.MATCH_STORE)
    return deliveries.missing_results(
        workspace.input("match_feed"), stored_matches, workspace.now
    )
