"""Entry points that run each job chain on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from touchline.leagues.dimensions import build_league_dimension
from touchline.plans.corrections import refresh_corrections
from touchline.plans.runs import count_nightly_output_rows, run
from touchline.raw.processed import count_landed_rows
from touchline.serving.documents import SUMMARY_DOCUMENTS
from touchline.workspace import Workspace


def nightly_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the nightly chain from ingestion to serving and return each output's row count."""
    workspace = Workspace.scratch(spark, sf_dir)
    run(workspace, "nightly_refresh")
    return count_nightly_output_rows(workspace)


def corrections_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply late and corrected results to freshly built outputs and report changes per match date."""
    workspace = Workspace.scratch(spark, sf_dir)
    return refresh_corrections(
        workspace, build_league_dimension(workspace.input("league_feed"))
    ).rows


def landed_files_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load landed files into the named raw tables, then the processed ones, and return row counts."""
    workspace = Workspace.scratch(spark, sf_dir)
    run(workspace, "landed_files_refresh")
    return count_landed_rows(workspace)


def summary_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate missing summaries and return all served summaries with their `origin`."""
    workspace = Workspace.scratch(spark, sf_dir)
    run(workspace, "summary_refresh")
    return workspace.read(SUMMARY_DOCUMENTS).select(
        "doc_id", "file_path", "origin", "article"
    )
