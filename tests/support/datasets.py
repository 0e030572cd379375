"""Access to input tables through Spark, DuckDB and plain Python, plus row comparison helpers."""

import math
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.sources.schemas import INPUT_TABLES
from touchline.workspace import SNAPSHOT_TIME, Workspace


class Dataset:
    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, folder

    def run(self, query: Callable[[SparkSession, str], DataFrame]) -> list[dict]:
        return rows_of(query(self.spark, str(self.folder)))

    def table(self, name: str) -> list[dict]:
        return _normalize_value(
            pq.read_table(self.folder / f"{name}.parquet").to_pylist()
        )

    def sql(self, statement: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in INPUT_TABLES:
                path = self.folder / f"{name}.parquet"
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
            return _normalize_value(
                connection.sql(statement).to_arrow_table().to_pylist()
            )

    def assert_agrees(
        self, query: Callable, statement: str, free_text: Iterable[str] = ()
    ) -> None:
        """Assert the query matches the reference SQL; `free_text` columns need only be non-empty."""
        rows = self.run(query)
        for column in free_text:
            assert all(row.pop(column) for row in rows)
        assert_same_rows(rows, self.sql(statement))


class Inputs(Dataset):
    """Initially empty input tables. Each call to `add` appends one Parquet file."""

    def __init__(self, spark: SparkSession, root: Path):
        super().__init__(spark, root / "inputs")
        self.warehouse = root / "warehouse"
        self.workspace = Workspace(
            spark, str(self.folder), str(self.warehouse), SNAPSHOT_TIME
        )
        for name in INPUT_TABLES:
            self.add(name)

    def add(self, name: str, *rows: dict) -> None:
        folder = self.folder / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))
        # Write and then rename, so a running stream never sees a partially written file.
        pq.write_table(table, self.folder / "unfinished")
        (self.folder / "unfinished").rename(
            folder / f"{len(list(folder.iterdir())):04d}.parquet"
        )

    def frame(self, name: str, *rows: dict) -> DataFrame:
        self.add(name, *rows)
        return self.workspace.input(name)

    def commits(self) -> set[Path]:
        """Return the metadata file path of every commit in the warehouse."""
        return set(self.warehouse.glob("**/superseded-*/_change.json"))


def rows_of(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    return _normalize_value(df.toArrow().to_pylist())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    renamed_df = selected_df.toDF(
        *(f"c{index}" for index in range(len(selected_df.columns)))
    )
    return sorted((tuple(row.values()) for row in rows_of(renamed_df)), key=_sort_key)


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert rows match in any order, with the same column order and floats within `tolerance`."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


def _normalize_value(value):
    if isinstance(value, dict):
        return {name: _normalize_value(item) for name, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _is_close(
            [*left.values()], [*right.values()], tolerance
        )
    if isinstance(left, list) and isinstance(right, list):
        pairs = zip(left, right)
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
