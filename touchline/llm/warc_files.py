"""WARC file source and sink. Each task streams its own files one record at a time."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.llm.corpus import BLOCK_BYTES, split_into_blocks
from touchline.llm.warc_format import (
    RECORD_SCHEMA,
    UNREADABLE,
    CorruptArchiveError,
    parse,
    serialize,
)
from touchline.sources.filesystem import Location
from touchline.sources.scratch import materialize
from touchline.sources.text_files import to_arrow_uri, list_files

TARGET_ARCHIVE_BYTES = 128 << 20
COMPRESSION_LEVEL = 4

_GZIP_MAGIC = b"\x1f\x8b"
_READ_SCHEMA = pa.schema(
    [("archive", pa.string()), *RECORD_SCHEMA, ("is_intact", pa.bool_())]
)
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_BATCH_SIZE = 1000


def write_archives(
    records: DataFrame, output_dir: str, archive_bytes: int = TARGET_ARCHIVE_BYTES
) -> DataFrame:
    """Write records to a new or empty directory as `.warc.gz` files of about `archive_bytes`.

    Each record is a separate gzip member. Returns an index of record locations: `record_id`,
    `archive`, `offset` and `length`. Task retries are idempotent because records are written in a
    deterministic order and each file is renamed into place only once complete. Empty input writes
    no files.
    """
    spark = records.sparkSession
    if Location(spark, output_dir).child_names():
        raise FileExistsError(f"{output_dir} is not empty.")
    uri = to_arrow_uri(spark, output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        pending = chain.from_iterable(
            block.to_pylist() for block in split_into_blocks(batches, "payload")
        )
        for file_index, first in zip(count(), pending):
            name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            )
            yield _write_archive(
                filesystem, base_path, name, chain([first], pending), archive_bytes
            )

    sorted_records = records.select(*RECORD_SCHEMA.names).sortWithinPartitions(
        "url", "date", "record_id"
    )
    return materialize(
        sorted_records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under a directory, tagging records with their `archive`.

    `is_intact` is false on a SHA-1 digest mismatch. A corrupt file yields the records before the
    corruption, followed by a record of type `unreadable` with the error message in `other_fields`.
    """
    uri = to_arrow_uri(spark, input_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        buffer, buffered_bytes = [], 0
        for name in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            for record in _read_archive(filesystem, f"{base_path}/{name}"):
                buffer.append(record | {"archive": name})
                buffered_bytes += len(record.get("payload", b""))
                if buffered_bytes >= BLOCK_BYTES or len(buffer) >= _RECORD_BATCH_SIZE:
                    yield pa.RecordBatch.from_pylist(buffer, _READ_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _READ_SCHEMA)

    files = list_files(spark, input_dir).where(
        col("file_path").rlike(r"\.warc(\.gz)?\z")
    )
    return files.select("file_path").mapInArrow(
        read_partition, from_arrow_schema(_READ_SCHEMA)
    )


def _write_archive(
    filesystem: fs.FileSystem,
    output_dir: str,
    name: str,
    records: Iterator[dict],
    target_bytes: int,
) -> pa.RecordBatch:
    """Write records until the file reaches `target_bytes`, and return their index entries."""
    filesystem.create_dir(output_dir)
    temp_path = f"{output_dir}/.{uuid4().hex}.open"
    entries = []
    offset = 0
    with filesystem.open_output_stream(temp_path, buffer_size=BLOCK_BYTES) as stream:
        for record in records:
            length = stream.write(
                gzip.compress(serialize(record), COMPRESSION_LEVEL, mtime=0)
            )
            entries.append(
                dict(
                    zip(
                        _INDEX_SCHEMA.names, (record["record_id"], name, offset, length)
                    )
                )
            )
            if (offset := offset + length) >= target_bytes:
                break
    filesystem.move(temp_path, f"{output_dir}/{name}")
    return pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _read_archive(filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
    with filesystem.open_input_stream(path, compression=None) as raw:
        stream = io.BufferedReader(raw, BLOCK_BYTES)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            yield from parse(stream)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {
                "record_type": UNREADABLE,
                "other_fields": str(error),
                "is_intact": False,
            }
