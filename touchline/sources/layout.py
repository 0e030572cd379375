"""Physical table layout: partitioning and clustering for partition pruning and data skipping."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, format_string

from touchline.functions.text import text_or_default
from touchline.session import scoped_settings
from touchline.sources.filesystem import Location

# A partition column for tables without a date. It is derived from the key and not read back.
KEY_RANGE = "key_range"

# Keys that differ only in their last few characters share a range, so recent ids are co-located.
# Ranges are hashed into a bounded number of partitions, regardless of the key format.
_RANGE_CHARACTERS = 4
_MAX_RANGE_PARTITIONS = 1024

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

TARGET_FILE_BYTES = 128 << 20

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 2


@dataclass(frozen=True, kw_only=True)
class Layout:
    """A table's `key` and partition columns, which hold dates, numbers or simple strings.

    With `gather`, rows are rebalanced by the partition columns and split at roughly `file_bytes`,
    so a partition's file count scales with its size.

    With `cluster_by`, rows are instead range-partitioned and sorted by these columns. This gives
    files, row groups and pages tight min/max statistics for data skipping. Clustering scatters the
    key, so the key gets a Bloom filter.
    """

    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    gather: bool = True
    cluster_by: Sequence[str] = ()
    file_bytes: int = TARGET_FILE_BYTES

    def partition(self, *values: object) -> str:
        """Return the partition path for the given partition column values."""
        path_values = (NULL_PARTITION if value is None else value for value in values)
        return "/".join(
            f"{name}={path_value}"
            for name, path_value in zip(self.partition_by, path_values)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the partition paths of `df`; their count is bounded by the date range or a constant."""
        values = (value.cast("string") for value in self._partition_values())
        return sorted(
            self.partition(*row) for row in df.select(*values).distinct().collect()
        )

    def is_in(self, partitions: Iterable[str]) -> Column:
        """Check whether a row belongs to one of the given partitions."""
        path_values = (
            text_or_default(value, NULL_PARTITION) for value in self._partition_values()
        )
        pattern = self.partition(*["%s"] * len(self.partition_by))
        return format_string(pattern, *path_values).isin(sorted(partitions))

    def write_files(self, df: DataFrame, folder: Location) -> int:
        """Write `df` as Parquet to a new folder and return the row count."""
        observation = Observation()
        options = dict(folder.parquet_options())
        sort_columns = [*self.partition_by, *self.cluster_by, *self.key]
        if KEY_RANGE in self.partition_by:
            df = df.withColumn(KEY_RANGE, self._key_range())
        if self.cluster_by:
            df = df.repartitionByRange(*sort_columns)
        elif self.partition_by and self.gather:
            df = df.hint("rebalance", *self.partition_by)
        df = df.observe(observation, expr("count(*) AS rows"))
        if self.cluster_by:
            df = df.sortWithinPartitions(*sort_columns)
            options |= _bloom_filter_options(self.key[0])
        aqe_settings = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_EXPANSION_FACTOR
            * self.file_bytes,
            # Each file adds overhead, so avoid coalescing many small partitions into one task.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
        with scoped_settings(
            df.sparkSession, aqe_settings if self.partition_by and self.gather else {}
        ):
            df.write.partitionBy(*self.partition_by).options(**options).parquet(
                str(folder)
            )
        return observation.get["rows"]

    def _partition_values(self) -> list[Column]:
        return [
            self._key_range() if name == KEY_RANGE else col(name)
            for name in self.partition_by
        ]

    def _key_range(self) -> Column:
        key_string = f"string({self.key[0]})"
        key_prefix = f"left({key_string}, length({key_string}) - {_RANGE_CHARACTERS})"
        return expr(f"pmod(xxhash64({key_prefix}), {_MAX_RANGE_PARTITIONS})")


def _bloom_filter_options(column_name: str) -> dict[str, str]:
    """Return Parquet options for a Bloom filter sized adaptively between 1 KB and 1 MB."""
    return {
        f"parquet.bloom.filter.enabled#{column_name}": "true",
        f"parquet.bloom.filter.candidates.number#{column_name}": "11",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
