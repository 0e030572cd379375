"""CLI entry point: run `python -m touchline.llm --help`, or pass this file to `spark-submit`."""

import argparse
import inspect
from collections.abc import Sequence

from touchline.llm import queries
from touchline.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"{name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="touchline.llm",
        description="Apply one corpus operator to a table of documents.",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument("--inputs", required=True, help="folder with documents.parquet")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
