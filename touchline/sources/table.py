"""Plain Parquet tables with atomic, partition-level writes.

Each change is staged next to the table, and its folders are then swapped in for the old ones:

    processed/matches/match_date=2025-04-05/   a table partition
    processed/_matches/staged-9f2c/            staging folder for a change
    processed/_matches/pending.json            commit marker, present until the change is applied
    processed/_matches/superseded-9f2c/        the partitions that the change replaced

This works like Spark's dynamic partition overwrite, with three differences: old folders are
retained instead of deleted, a partition can be emptied, and an interrupted job changes either all
partitions or none. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from touchline.operators.keyed import filter_new_keys, upsert_by_key
from touchline.session import limit_listing_parallelism
from touchline.sources.filesystem import Location
from touchline.sources.layout import KEY_RANGE, NULL_PARTITION, Layout
from touchline.sources.scratch import materialize_with_metrics

_STATE_FILE = "_table.json"
_CHANGE_FILE = "_change.json"
_PENDING_FILE = "pending.json"


class MicroBatch(NamedTuple):
    """Identifies a streaming micro-batch. `stream` is the id from the stream's checkpoint."""

    stream: str
    number: int


@dataclass(frozen=True)
class Table(Layout):
    """A Parquet table at `path`. Write methods return the input row count.

    `initial` supplies seed rows, which are read in place until a write other than `append` absorbs
    them. A write with a `batch` is applied at most once. Partitions are identified by folder path.
    """

    spark: SparkSession
    path: str
    initial: Callable[[], DataFrame] | None = None

    def is_written(self) -> bool:
        return bool(self._state())

    def exists(self) -> bool:
        return self.initial is not None or self.is_written()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing the files of any others.

        The result can be used as input to the next write, but is invalid after that write.
        """
        state, dfs = self._state(), []
        partition_filter = None if partitions is None else set(partitions)
        if state:
            schema = StructType.fromJson(state["schema"])
            dfs = [
                self._scan(*source, schema, partition_filter)
                for source in self._places()
            ]
        if self._rests_on_initial(state):
            initial_df = self.initial()
            dfs.append(
                initial_df
                if partition_filter is None
                else initial_df.filter(self.is_in(partition_filter))
            )
        if not dfs:
            raise FileNotFoundError(f"No job has written {self.path} yet.")
        return reduce(DataFrame.unionByName, dfs)

    def partitions(self) -> list[str]:
        """Return the sorted non-empty partitions, without scanning the table's data files."""
        names = {name for source in self._places() for name in self._listed(*source)}
        if self._rests_on_initial(self._state()):
            names.update(self.partitions_of(self.initial()))
        return sorted(names)

    def latest(self, count: int) -> DataFrame:
        """Read the latest `count` partitions of a date-partitioned table."""
        date_partitions = [
            name for name in self.partitions() if not name.endswith(NULL_PARTITION)
        ]
        return self.read(date_partitions[::-1][:count])

    def holding(self, keys: DataFrame) -> list[str] | None:
        """Return the partitions that may contain these keys, or None if the table is unpartitioned."""
        if not self.partition_by:
            return None
        if KEY_RANGE in self.partition_by:
            return self.partitions_of(keys)
        min_key, max_key = keys.agg(F.min(self.key[0]), F.max(self.key[0])).first()
        candidates = self.read().filter(col(self.key[0]).between(min_key, max_key))
        return self.partitions_of(
            candidates.join(keys.select(*self.key), list(self.key), "semi")
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows with these keys, fully reading only the partitions that may contain them."""
        return self.read(self.holding(keys)).join(
            keys.select(*self.key), list(self.key), "semi"
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the whole table with `rows`."""
        return self._write(rows, None)

    def replace_partitions(self, rows: DataFrame, partitions: Sequence[str]) -> int:
        """Remove the given partitions and add `rows`, leaving all other files unchanged."""
        if partitions and self._rests_on_initial(self._state()):
            self.replace(self.read())
        return self._write(rows, partitions)

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> int:
        return 0 if self._is_replayed(batch) else self._write(rows, [], batch)

    def insert_absent(self, rows: DataFrame) -> int:
        """Append only the rows whose key is not in the table yet (first write wins)."""
        return self.append(
            filter_new_keys(rows, self.read(), self.key) if self.exists() else rows
        )

    def upsert(self, rows: DataFrame, batch: MicroBatch | None = None) -> int:
        """Upsert `rows` by key, rewriting only the old and new partitions of those keys."""
        if self._is_replayed(batch):
            return 0
        if not self.exists():
            return self._write(rows, None, batch)
        incoming, metrics = materialize_with_metrics(rows, size=F.count("*"))
        if metrics["size"]:
            affected_partitions = None
            if self.partition_by and not self._rests_on_initial(self._state()):
                affected_partitions = sorted(
                    {*self.holding(incoming), *self.partitions_of(incoming)}
                )
            existing = self.read(affected_partitions).select(*rows.columns)
            self._write(
                upsert_by_key(existing, incoming, self.key), affected_partitions, batch
            )
        return metrics["size"]

    def finish_change(self) -> None:
        """Apply the pending commit, if any. Every step is idempotent and safe to retry."""
        if not (change := self._pending()):
            return
        staged, superseded, stale_partitions = change
        if stale_partitions is None:
            staged.take_place_of(self._folder, aside=superseded)
        else:
            for name in stale_partitions:
                (self._folder / name).move_to(superseded / name)
                (staged / name).move_to(self._folder / name)
            staged.merge_into(self._folder)
            (staged / _STATE_FILE).take_place_of(
                self._folder / _STATE_FILE, aside=superseded / _STATE_FILE
            )
        (self._side / _PENDING_FILE).move_to(superseded / _CHANGE_FILE)

    @cached_property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    @cached_property
    def _side(self) -> Location:
        parent, _, name = str(self._folder).rpartition("/")
        return Location(self.spark, f"{parent}/_{name}")

    def _pending(self) -> tuple[Location, Location, list[str] | None] | None:
        """Return the pending commit's staged and superseded folders and the partitions left to remove.

        The partition list is None for a full overwrite.
        """
        if not (self._side / _PENDING_FILE).exists():
            return None
        change_id, stale_partitions = json.loads(
            (self._side / _PENDING_FILE).read_text()
        )
        staged, superseded = (
            self._side / f"{prefix}-{change_id}" for prefix in ("staged", "superseded")
        )
        return (
            staged,
            superseded,
            stale_partitions
            and sorted({*stale_partitions} - {*self._listed(superseded)}),
        )

    def _places(self) -> list[tuple[Location, Sequence[str]]]:
        """Return the folders that hold current data, each with the stale partitions to exclude."""
        if not (change := self._pending()):
            return [(self._folder, ())]
        staged, _, stale_partitions = change
        if stale_partitions is None:
            return [(staged if staged.exists() else self._folder, ())]
        return [(staged, ()), (self._folder, stale_partitions)]

    def _state(self) -> dict:
        files = (folder / _STATE_FILE for folder, _ in self._places())
        return next(
            (json.loads(file.read_text()) for file in files if file.exists()), {}
        )

    def _rests_on_initial(self, state: dict) -> bool:
        return self.initial is not None and not state.get("whole")

    def _is_replayed(self, batch: MicroBatch | None) -> bool:
        if not batch or not (last_batch := self._state().get("batch")):
            return False
        if batch.stream != MicroBatch(*last_batch).stream:
            raise RuntimeError(
                f"{self.path} was written by stream {MicroBatch(*last_batch).stream}, not {batch.stream}. "
                "Restore that stream's checkpoint, or start its tables afresh as well."
            )
        return batch.number <= MicroBatch(*last_batch).number

    def _write(
        self,
        rows: DataFrame,
        stale_partitions: Sequence[str] | None,
        batch: MicroBatch | None = None,
    ) -> int:
        state = self._state()
        names = self._folder.child_names()
        is_full_overwrite = stale_partitions is None
        has_unpartitioned_files = any(name.endswith(".parquet") for name in names)
        if (names and not state) or (
            has_unpartitioned_files and self.partition_by and not is_full_overwrite
        ):
            raise FileExistsError(
                f"{self.path} holds files that are not laid out as this table's."
            )
        change_id = uuid4().hex
        staged = self._side / f"staged-{change_id}"
        row_count = self.write_files(rows, staged)
        stale_partitions = stale_partitions and sorted(
            {*stale_partitions} & {*self._listed(self._folder)}
        )
        if not (row_count or stale_partitions or is_full_overwrite) and self.exists():
            return 0
        (staged / _CHANGE_FILE).create(
            json.dumps([change_id, stale_partitions if state else None])
        )
        state["schema"] = rows.schema.jsonValue()
        state["whole"] = state.get("whole") or is_full_overwrite
        state["batch"] = batch or state.get("batch")
        (staged / _STATE_FILE).create(json.dumps(state))
        (staged / _CHANGE_FILE).move_to(self._side / _PENDING_FILE)
        self.finish_change()
        return row_count

    def _listed(self, folder: Location, excluded: Sequence[str] = ()) -> list[str]:
        return sorted({*folder.partition_paths(self.partition_by)} - {*excluded})

    def _scan(
        self,
        folder: Location,
        excluded: Sequence[str],
        schema: StructType,
        partition_filter: set[str] | None,
    ) -> DataFrame:
        paths = [base_path := str(folder)]
        if excluded or partition_filter is not None:
            names = self._listed(folder, excluded)
            paths = [
                f"{base_path}/{name}"
                for name in names
                if partition_filter is None or name in partition_filter
            ]
        with limit_listing_parallelism(self.spark):
            rows = (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
        return rows.selectExpr(*schema.names)
