"""A file arrival log that streams can read instead of listing the landing folder.

Spark's file source lists the whole folder on the driver for every micro-batch and skips empty and
hidden files. With the log, a micro-batch opens only the files in its log entries, and file
discovery is a separate, incremental step:

1. Folders that have not been modified since their last listing are skipped.
2. The remaining folders are listed on executors, and their paths are hashed into one digest per
   *shard* (paths with a common prefix). A shard with an unchanged digest has no new files.
3. Only paths in changed shards are looked up in the log, starting from the lowest changed shard.
"""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, regexp_replace, xxhash64

from touchline.functions.columns import any_of, lookup
from touchline.operators.keyed import filter_new_keys
from touchline.session import scoped_settings
from touchline.sources.filesystem import Location
from touchline.sources.landing import is_json_in_folders, is_in_folders, top_folder
from touchline.sources.scratch import materialize
from touchline.sources.text_files import list_files
from touchline.workspace import TableSpec, Workspace

ARRIVALS = TableSpec("live/arrivals", key=("file_path",))
SHARDS = TableSpec("live/arrival_shards")

# A recent folder mtime is unreliable: files added in the same clock tick leave it unchanged.
SETTLING_SECONDS = 60

_ARRIVAL_SCHEMA = "file_path string, modified_at timestamp"
_SHARD_SCHEMA = (
    "folder string, shard string, files bigint, digest bigint, listed_as_of bigint"
)


def log_arrivals(
    workspace: Workspace, folders: Sequence[str], files_per_entry: int | None = None
) -> dict[str, int]:
    """Log the new JSON files in `folders`, with at most `files_per_entry` paths per log file.

    Return the `listed_folders`, `changed_shards` and `arrived` (new file) counts.
    """
    spark = workspace.spark
    log = workspace.table(ARRIVALS)
    shards = workspace.table(SHARDS)
    for table, schema in ((log, _ARRIVAL_SCHEMA), (shards, _SHARD_SCHEMA)):
        if not table.exists():
            table.append(spark.createDataFrame([], schema))
    stored_shards = shards.read()
    stored_mtimes = dict(
        stored_shards.groupBy("folder").agg(F.max("listed_as_of")).collect()
    )
    mtimes = {
        name: _get_stable_mtime(Location(spark, workspace.landing) / name)
        for name in folders
    }
    mtimes = {
        name: mtime
        for name, mtime in mtimes.items()
        if not mtime or mtime != stored_mtimes.get(name)
    }
    if not mtimes:
        return {"listed_folders": 0, "changed_shards": 0, "arrived": 0}

    listed_files = list_files(spark, workspace.landing, list(mtimes)).filter(
        is_json_in_folders(*mtimes)
    )
    current_shards = materialize(
        listed_files.groupBy(top_folder().alias("folder"), _shard_key())
        .agg(
            F.count("*").alias("files"), bit_xor(xxhash64("file_path")).alias("digest")
        )
        .withColumn("listed_as_of", lookup(mtimes, "folder").cast("long"))
    )
    changed_shards = materialize(
        filter_new_keys(current_shards, stored_shards, ["shard", "files", "digest"])
    )
    folder_changes = (
        changed_shards.groupBy("folder").agg(F.min("shard"), F.count("*")).collect()
    )
    new_file_count = 0
    if folder_changes:
        range_filters = (
            is_in_folders(name) & (col("file_path") >= min_shard)
            for name, min_shard, _ in folder_changes
        )
        candidate_files, logged_files = (
            files.join(changed_shards, _shard_key() == changed_shards["shard"], "semi")
            for files in (
                listed_files.drop("size"),
                log.read().filter(any_of(*range_filters)),
            )
        )
        with scoped_settings(
            spark, {"spark.sql.files.maxRecordsPerFile": files_per_entry or 0}
        ):
            new_file_count = log.append(
                filter_new_keys(candidate_files, logged_files, log.key).sort(
                    "file_path"
                )
            )
    if folder_changes or any(
        mtime and name in stored_mtimes for name, mtime in mtimes.items()
    ):
        shards.replace(
            stored_shards.filter(~col("folder").isin(*mtimes)).unionByName(
                current_shards
            )
        )
    changed_shard_count = sum(count for *_, count in folder_changes)
    return {
        "listed_folders": len(mtimes),
        "changed_shards": changed_shard_count,
        "arrived": new_file_count,
    }


def read_arrival_stream(
    workspace: Workspace, entry_by_entry: bool = False
) -> DataFrame:
    """Read the arrival log as a stream of `file_path` and `modified_at`."""
    options = {"maxFilesPerTrigger": 1} if entry_by_entry else {}
    reader = workspace.spark.readStream.schema(_ARRIVAL_SCHEMA).options(**options)
    return reader.parquet(workspace.path(ARRIVALS.name))


def _shard_key() -> Column:
    """Return the path without its extension and the last three characters of its file key.
    File keys are IDs or start with a date, so one day's files fall into only a few shards.
    """
    return regexp_replace("file_path", r"[^/]{0,3}\.json\z", "").alias("shard")


def _get_stable_mtime(folder: Location) -> int:
    """Return the folder's mtime, or 0 if it cannot be relied on to detect later changes."""
    changed_at = folder.entries_changed_at()
    return changed_at if changed_at < 1000 * (time.time() - SETTLING_SECONDS) else 0
