"""Command-line interface: `python -m touchline --help` or `spark-submit touchline/__main__.py`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from touchline.plans.catalog import CHAINS, JOBS
from touchline.plans.runs import run
from touchline.queries import QUERIES
from touchline.session import build_session
from touchline.streaming.runner import TriggerConfig
from touchline.workspace import Workspace

_JOB_OPTIONS = (
    *("first_date", "last_date", "dates", "day", "days"),
    *("competitions", "cutoff", "file_bytes", "pace"),
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    if args.command == "list":
        _print_catalog()
    elif args.command == "query":
        _run_query(args)
    else:
        _run_job(args, parser)


def _print_catalog() -> None:
    for name, steps in CHAINS.items():
        print(f"{name} [run]\n    {' -> '.join(steps)}")
    for name in sorted({*JOBS, *QUERIES} - {*CHAINS}):
        commands = [
            cmd for cmd, names in (("run", JOBS), ("query", QUERIES)) if name in names
        ]
        summary = inspect.getdoc(QUERIES.get(name) or JOBS[name]).splitlines()[0]
        print(f"{name} [{', '.join(commands)}]\n    {summary}")


def _run_query(args: argparse.Namespace) -> None:
    df = QUERIES[args.name](build_session(), args.inputs)
    if args.output:
        df.write.save(args.output, args.format)
    else:
        df.show(truncate=60)


def _run_job(args: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    if args.files_per_batch or args.interval:
        args.pace = TriggerConfig(args.files_per_batch, args.interval)
    options = {
        name: value for name in _JOB_OPTIONS if (value := getattr(args, name, None))
    }
    job_params = (
        inspect.signature(JOBS[args.name]).parameters if args.name in JOBS else ()
    )
    if unsupported := [name for name in options if name not in job_params]:
        parser.error(f"{args.name} does not take: {', '.join(unsupported)}")
    workspace = Workspace(
        build_session(), args.inputs, args.warehouse, args.now, args.landing
    )
    print(json.dumps(run(workspace, args.name, **options)))


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Football match-day data jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all chains, jobs and queries")

    query = subparsers.add_parser(
        "query", help="answer one query on a scratch warehouse"
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--inputs", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="new folder for the result; without it, show some rows"
    )
    query.add_argument("--format", default="parquet", choices=["parquet", "json"])

    job = subparsers.add_parser("run", help="run a job or a chain on a warehouse")
    job.add_argument("name", choices=[*CHAINS, *JOBS], metavar="NAME")
    job.add_argument("--inputs", required=True, help="folder of the input tables")
    job.add_argument("--warehouse", required=True, help="folder that the jobs write to")
    job.add_argument(
        "--landing", help="folder of landed files, in place of the raw_files table"
    )
    job.add_argument(
        "--now",
        type=_parse_timestamp,
        default=datetime.now(UTC).replace(microsecond=0),
        help="time of the run; give the same one again to resume a stopped chain",
    )
    options = job.add_argument_group("options of single jobs")
    options.add_argument("--first-date", type=date.fromisoformat, help="match_ingest")
    options.add_argument("--last-date", type=date.fromisoformat, help="match_ingest")
    options.add_argument(
        "--day", choices=["today", "tomorrow"], help="upcoming_matches_sync"
    )
    options.add_argument(
        "--competitions", type=int, nargs="+", help="either of these two jobs"
    )
    options.add_argument(
        "--days", type=int, help="thread_link, table_freshness: how many dates"
    )
    options.add_argument(
        "--dates", type=date.fromisoformat, nargs="+", help="the transforms"
    )
    options.add_argument(
        "--file-bytes", type=int, help="raw tables: the file size to aim at"
    )
    options.add_argument(
        "--cutoff", type=_parse_timestamp, help="models: end of the training period"
    )
    options.add_argument(
        "--files-per-batch", type=int, help="streams: limit on a batch"
    )
    options.add_argument(
        "--interval", help="streams: keep running, such as '30 seconds'"
    )
    return parser
