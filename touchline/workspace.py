"""What a job works on, and what it reports."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from touchline.session import SKEW_DEFAULTS, set_defaults
from touchline.sources.filesystem import Location
from touchline.sources.landing import is_in_folders, read_folder
from touchline.sources.layout import KEY_RANGE, Layout
from touchline.sources.schemas import INPUT_TABLES
from touchline.sources.scratch import ScratchFolder
from touchline.sources.table import Table

logger = logging.getLogger("touchline")

# The clock of the one-call queries. It is fixed so that their results can be reproduced.
SNAPSHOT_TIME = datetime(2025, 4, 13, 23, tzinfo=UTC)

# Some dates of a table, among them None for its rows without one; or None for all.
Dates = Sequence[date | None] | None


@dataclass(frozen=True)
class TableSpec(Layout):
    """A table's place in the warehouse, and its layout.

    `initial` gives the table's rows until a job replaces them. For a store these are the documents
    stored earlier, read where they lie. For a processed table they are its rows computed on demand.
    """

    name: str
    initial: Callable[["Workspace"], DataFrame] | None = None

    @classmethod
    def by_key_range(cls, name: str, *key: str, **options) -> "TableSpec":
        """A table without a date, of which an upsert rewrites only the ranges of its keys."""
        return cls(name, key=key, partition_by=(KEY_RANGE,), **options)


@dataclass(frozen=True)
class Workspace:
    """A folder of input tables, the warehouse folder that jobs write to, and the time of the run.

    With `landing`, landed files are read from that folder instead of the `raw_files` table. The
    session is told to split hot join keys, unless it has made its own choice about that.
    """

    spark: SparkSession
    inputs: str
    warehouse: str | ScratchFolder
    now: datetime
    landing: str | None = None

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("The time of a run needs a time zone.")
        set_defaults(self.spark, SKEW_DEFAULTS)

    @classmethod
    def scratch(cls, spark: SparkSession, inputs: str) -> "Workspace":
        """An empty warehouse that lasts as long as the application, at `SNAPSHOT_TIME`."""
        return cls(spark, str(inputs), ScratchFolder(spark), SNAPSHOT_TIME)

    @property
    def today(self) -> date:
        return self.now.astimezone(UTC).date()

    def path(self, name: str) -> str:
        return f"{str(self.warehouse).rstrip('/')}/{name}"

    def input(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(
            f"{self.inputs}/{name}.parquet"
        )

    def landed(self, *folders: str) -> DataFrame:
        """The landed files in these top folders, or all, in the shape of the `raw_files` table."""
        if self.landing:
            return read_folder(self.spark, self.landing, folders)
        files = self.input("raw_files")
        return files.filter(is_in_folders(*folders)) if folders else files

    def input_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """An input table as a stream of the files that arrive in it."""
        path = f"{self.inputs}/{name}.parquet"
        if Location(self.spark, path).is_file():
            # A file stream takes a folder or a pattern, but not the path of a single file.
            path = f"{self.inputs}/{{{name}.parquet}}"
        limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return (
            self.spark.readStream.schema(INPUT_TABLES[name])
            .options(**limit)
            .parquet(path)
        )

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, which finishes a change that a stopped job had committed."""
        table = self._table(spec)
        table.finish_change()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        if (
            isinstance(self.warehouse, ScratchFolder)
            and not self.warehouse.in_use
            and spec.initial
        ):
            return spec.initial(self)
        return self._table(spec).read()

    def read_dates(self, spec: TableSpec, dates: Sequence[date | None]) -> DataFrame:
        """Some dates of a table that is partitioned by date; no other folder is listed."""
        return self._table(spec).read(map(spec.partition, dates))

    def read_latest(self, spec: TableSpec, count: int) -> DataFrame:
        """The same for its latest dates, which are told by the names of its folders."""
        return self._table(spec).latest(count)

    def _table(self, spec: TableSpec) -> Table:
        initial = (lambda: spec.initial(self)) if spec.initial else None
        layout = {option.name: getattr(spec, option.name) for option in fields(Layout)}
        return Table(self.spark, self.path(spec.name), initial, **layout)


@dataclass(frozen=True)
class JobResult:
    """The rows that tell what a job did, its figures, and whether it ran or was `aborted`."""

    rows: DataFrame
    counts: dict[str, float]
    status: str = "succeeded"


def job(function: Callable[..., JobResult]) -> Callable[..., JobResult]:
    """Mark a function that changes the warehouse; its status and figures are logged."""

    @wraps(function)
    def run(workspace: Workspace, *args, **kwargs) -> JobResult:
        result = function(workspace, *args, **kwargs)
        logger.info("%s %s: %s", function.__name__, result.status, result.counts)
        return result

    return run


def rebuild_table(
    workspace: Workspace, spec: TableSpec, dates: Dates = None
) -> JobResult:
    """Compute a processed table afresh, or only some of its dates; the others' files then stay."""
    table = workspace.table(spec)
    rows = spec.initial(workspace)
    if dates is None or not table.is_written():
        written = table.replace(rows)
    else:
        partitions = [table.partition(day) for day in dates]
        written = table.replace_partitions(
            rows.filter(table.is_in(partitions)), partitions
        )
    return JobResult(table.read(), {"written": written})
