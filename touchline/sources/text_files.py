"""Read and write text files by exact name on the executors.

Spark's built-in sources skip empty files and names starting with `_` or `.`, and generate their
own output file names.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    count_if,
    explode,
    lit,
    make_valid_utf8,
    regexp_replace,
    substring_index,
)

from touchline.functions.columns import ColumnOrName
from touchline.session import get_task_count
from touchline.sources.filesystem import Location
from touchline.sources.scratch import materialize, materialize_with_metrics

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_LISTING_BATCH_SIZE = 1000


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] = ()
) -> DataFrame:
    """List the files in `root`, or only in `folders`, as relative `file_path`, `modified_at`, `size`.

    The tree is traversed once, breadth-first, with each level's folders distributed across tasks.
    A task holds one folder's direct entries at a time. The result is materialized for reuse.
    """
    uri = to_arrow_uri(spark, root)
    num_tasks = get_task_count(spark)

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for folder in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            file_infos = filesystem.get_file_info(
                fs.FileSelector(f"{base_path}/{folder}", allow_not_found=True)
            )
            entries = [
                info
                for info in file_infos
                if info.is_file or info.type == fs.FileType.Directory
            ]
            for start in range(0, len(entries), _LISTING_BATCH_SIZE):
                chunk = entries[start : start + _LISTING_BATCH_SIZE]
                paths = [
                    info.path.removeprefix(base_path).lstrip("/") for info in chunk
                ]
                mtimes = [info.mtime for info in chunk]
                sizes = [info.size for info in chunk]
                folder_flags = [not info.is_file for info in chunk]
                yield pa.record_batch(
                    [paths, mtimes, sizes, folder_flags], schema=_LISTING_SCHEMA
                )

    schema = "file_path string, modified_at timestamp, size long, is_folder boolean"
    start_folders = list(folders) or [""]
    pending = spark.range(1, numPartitions=1).select(
        explode(lit(start_folders)).alias("file_path")
    )
    levels, pending_count = [], len(start_folders)
    while pending_count:
        listing = pending.repartition(min(pending_count, num_tasks)).mapInArrow(
            list_entries, schema
        )
        level, metrics = materialize_with_metrics(
            listing, folders=count_if("is_folder")
        )
        levels.append(level.filter("NOT is_folder").drop("is_folder"))
        pending = level.filter("is_folder").select("file_path")
        pending_count = metrics["folders"]
    return materialize(
        reduce(DataFrame.union, levels).repartition(num_tasks, "file_path")
    )


def with_file_text(listing: DataFrame, root: str) -> DataFrame:
    """Add `file_text` to a file listing, returning rows with the `raw_files` schema.

    `file_text` is an expression over the path. Spark pushes filters and semi or anti joins below
    it, so only matching files are opened, and none at all if the column is pruned.
    """
    uri = to_arrow_uri(listing.sparkSession, root)

    @arrow_udf("binary")
    def read_content(paths: pa.Array) -> pa.Array:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        return pa.array(
            [_read_file(filesystem, f"{base_path}/{path}") for path in paths.tolist()],
            pa.binary(),
        )

    text = make_valid_utf8(read_content("file_path").cast("string"))
    return listing.select("file_path", "modified_at", text.alias("file_text"))


def write_new_files(files: DataFrame, root: str) -> int:
    """Write (`FOLDER/NAME` path, text) rows as files under `root` and return the number created.

    Existing files are skipped, and each file is only renamed into place once complete, so tasks
    are safe to retry. Paths are escaped with `sanitize_path`.
    """
    uri = to_arrow_uri(files.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths, texts = (column.to_pylist() for column in batch.columns)
            created = [
                _create_file(filesystem, f"{base_path}/{path}", text)
                for path, text in zip(paths, texts)
            ]
            yield pa.record_batch({"created": pa.array(created, pa.bool_())})

    path_column, text_column = files.columns
    results = files.select(sanitize_path(path_column), text_column).mapInArrow(
        write_batches, "created boolean"
    )
    return results.agg(count_if("created")).first()[0]


def sanitize_path(path: ColumnOrName) -> Column:
    """Escape all slashes but the first to prevent path traversal, since names come from data."""
    name = regexp_replace(regexp_replace(path, r"\A[^/]*/", ""), "/", "%2F")
    return concat(substring_index(path, "/", 1), lit("/"), name)


def write_document(
    df: DataFrame, line_column: str, sort_columns: Sequence[ColumnOrName], path: str
) -> None:
    """Write the sorted lines to a single text file, archiving any existing file at `path`.

    One task streams the lines through Spark's sort, which spills to disk, so there is no row limit.
    """
    folder, _, name = path.rpartition("/")
    staging_root = Location(df.sparkSession, f"{folder}/_{name}")
    change_id = uuid4().hex
    staged = staging_root / f"staged-{change_id}"
    df.repartition(1).sortWithinPartitions(*sort_columns).select(
        line_column
    ).write.text(str(staged))
    [part_file] = staged.file_paths(".txt")
    target = Location(df.sparkSession, path)
    (staged / part_file).take_place_of(
        target, aside=staging_root / f"superseded-{change_id}" / name
    )


def to_arrow_uri(spark: SparkSession, root: str) -> str:
    """Convert a path to the format that `pyarrow.fs.FileSystem.from_uri` accepts."""
    scheme, _, path = str(Location(spark, root)).partition(":")
    # PyArrow takes plain paths for local files and does not recognize the s3a or s3n schemes.
    return path if scheme == "file" else f"{re.sub('^s3[an]$', 's3', scheme)}:{path}"


def _read_file(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.readall()


def _create_file(filesystem: fs.FileSystem, path: str, text: str) -> bool:
    if filesystem.get_file_info(path).type != fs.FileType.NotFound:
        return False
    folder, _, _ = path.rpartition("/")
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(text.encode())
    filesystem.move(temp_path, path)
    return True
