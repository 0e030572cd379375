"""Run a job or chain by name, log each run, and resume interrupted chains."""

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from touchline.discussions.records import DISCUSSIONS
from touchline.leagues.dimensions import LEAGUES, TEAMS
from touchline.matches.processed import MATCHES
from touchline.operators.counting import count_rows_by_table
from touchline.operators.frames import create_single_row_df
from touchline.plans.catalog import CHAINS, JOBS
from touchline.serving.documents import MATCH_DOCUMENTS, STANDINGS_DOCUMENTS
from touchline.standings.processed import LEAGUE_TABLES
from touchline.weather.processed import MATCH_WEATHER
from touchline.workspace import TableSpec, Workspace

RUN_LOG = TableSpec("runs")

NIGHTLY_OUTPUTS = {
    "leagues": LEAGUES,
    "teams": TEAMS,
    "matches_processed": MATCHES,
    "weather_processed": MATCH_WEATHER,
    "standings_processed": LEAGUE_TABLES,
    "discussions_processed": DISCUSSIONS,
    "match_documents": MATCH_DOCUMENTS,
    "standings_documents": STANDINGS_DOCUMENTS,
}


def run(
    workspace: Workspace, name: str = "nightly_refresh", **options
) -> dict[str, str]:
    """Run the named job (with `options`) or chain and return the status of each job executed.

    A chain continues after an aborted load but stops on an error. When rerun with the same
    `workspace.now`, it skips the jobs that already finished. Every job is also idempotent.
    """
    if name in JOBS:
        return {name: _run_and_log_job(workspace, name, options)}
    if name not in CHAINS:
        raise ValueError(
            f"Unknown job {name!r}; choose from {', '.join([*CHAINS, *JOBS])}."
        )
    if options:
        raise ValueError("Options apply to single jobs, not to chains.")
    steps = CHAINS[name]
    finished = _get_finished_jobs(workspace, name)
    return {
        step: _run_and_log_job(workspace, step, {}, name)
        for step in steps
        if step not in finished
    }


def count_nightly_output_rows(workspace: Workspace) -> DataFrame:
    """Return the row count of each table that the nightly chain produces."""
    return count_rows_by_table(
        {name: workspace.read(spec) for name, spec in NIGHTLY_OUTPUTS.items()}
    )


def _run_and_log_job(
    workspace: Workspace, name: str, options: dict, chain: str = ""
) -> str:
    try:
        result = JOBS[name](workspace, **options)
    except Exception as error:
        _append_run_log(workspace, chain, name, "failed", {"error": repr(error)})
        raise
    _append_run_log(workspace, chain, name, result.status, result.counts)
    return result.status


def _append_run_log(
    workspace: Workspace, chain: str, name: str, status: str, details: dict
) -> None:
    entry = create_single_row_df(
        workspace.spark,
        run_time=workspace.now,
        chain=chain,
        job=name,
        status=status,
        details=json.dumps(details),
        ended_at=current_timestamp(),
    )
    workspace.table(RUN_LOG).append(entry)


def _get_finished_jobs(workspace: Workspace, chain: str) -> set[str]:
    run_log = workspace.table(RUN_LOG)
    if not run_log.exists():
        return set()
    is_current_run = (col("run_time") == workspace.now) & (col("chain") == chain)
    finished = (
        run_log.read()
        .filter(is_current_run & (col("status") != "failed"))
        .select("job")
        .distinct()
    )
    return {row.job for row in finished.collect()}
