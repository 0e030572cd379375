"""Standalone thread and discussion queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.discussions import records, threads
from touchline.matches.processed import read_matches
from touchline.operators.nesting import split_struct_array
from touchline.workspace import Workspace


def top_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten highest-scoring comments for each thread."""
    return threads.top_comments(
        Workspace.scratch(spark, sf_dir).input("forum_comments")
    )


def thread_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest match threads and return a summary for each match date."""
    return threads.ingest_threads(Workspace.scratch(spark, sf_dir)).rows


def discussions_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the processed discussion table, with thread titles and bodies in a separate array."""
    discussions = records.transform_discussions(Workspace.scratch(spark, sf_dir)).rows
    return split_struct_array(
        discussions, "threads", "thread_texts", records.THREAD_TEXT_FIELDS
    )


def discussion_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each stored discussion record against its match's date and team names."""
    workspace = Workspace.scratch(spark, sf_dir)
    audited = records.audit_records(
        workspace.read(records.DISCUSSION_STORE), read_matches(workspace)
    )
    return audited.select("match_id", "is_valid", "passed", "failed")
