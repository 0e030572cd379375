"""Utilities to read documents, process them in size-bounded Arrow blocks and filter them by id."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    row_number,
    struct,
    to_json,
)

from touchline.llm.arrays import counts_to_offsets, runs
from touchline.operators.joins import split_by_candidate_keys
from touchline.session import get_task_count
from touchline.sources.scratch import materialize, materialize_with_metrics

# Bytes of text per NumPy kernel call, small enough for its arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 20

# Stored input bytes per shard. Post-shuffle steps hold one shard in memory at a time.
SHARD_BYTES = 8 << 20

BROADCAST_IDS = 1_000_000

_VECTOR_CHUNK_SIZE = 1 << 9


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep the row with the greatest text for each non-null `doc_id`, preserving all columns.

    The duplicate check reads only the id column, so full rows are shuffled only if it finds any.
    """
    valid_df = documents.filter(col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_df
    window = Window.partitionBy("row.doc_id").orderBy(desc("row.text"), to_json("row"))
    rows = valid_df.select(struct("*").alias("row"))
    return (
        rows.withColumn("rank", row_number().over(window))
        .filter("rank = 1")
        .select("row.*")
    )


def document_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the standard operator input: `doc_id`, the full `text` and any `extra_cols`.

    Rows with a null id are dropped. Duplicate ids keep the row with the greatest text.
    """
    cols = col("doc_id").cast("long").alias("doc_id"), col("text").cast("string").alias(
        "text"
    )
    return deduplicate_documents(documents.select(*cols, *extra_cols))


@dataclass(frozen=True)
class Corpus:
    """Document texts backed by a direct file scan.

    They are cheap to rescan, their size is known, and a task retried after executor loss reads the
    same rows in the same order.
    """

    texts: DataFrame
    stored_bytes: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Build a corpus from `document_texts`, materializing it unless it is a plain file scan."""
        texts = document_texts(documents)
        if _source_plan_node(texts).nodeName() != "LogicalRelation":
            texts = materialize(texts)
        return cls(texts, int(str(_source_plan_node(texts).stats().sizeInBytes())))

    @property
    def shards(self) -> int:
        """Number of shards needed to bound the shard size, with at least one per core."""
        cores = self.texts.sparkSession.sparkContext.defaultParallelism
        return max(cores, -(-self.stored_bytes // SHARD_BYTES))

    def map_shards(
        self,
        rows: DataFrame,
        kernel: Callable[[pa.Table], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Repartition by `shard`, an id in `[0, shards)`, and apply `kernel` to each shard."""
        num_tasks = min(self.shards, get_task_count(rows.sparkSession))
        return map_partitioned_shards(
            rows.repartitionById(num_tasks, "shard"), kernel, schema
        )


def map_partitioned_shards(
    partitioned_df: DataFrame,
    kernel: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply `kernel` to each `shard`, sorted by `sort_cols`. A shard must not span partitions.

    Each task processes one shard at a time, so its memory use is independent of the session's
    shuffle partition count.
    """

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, length)
            for batch in batches
            for start, length in zip(*runs(batch["shard"].to_numpy()))
        )
        for _, shard_chunks in groupby(chunks, lambda chunk: chunk["shard"][0].as_py()):
            yield from kernel(pa.Table.from_batches(shard_chunks))

    return partitioned_df.sortWithinPartitions("shard", *sort_cols).mapInArrow(
        apply_kernel, schema
    )


def _source_plan_node(rows: DataFrame):
    node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about `size` bytes of `column`.

    A block may exceed `size`, but by less than the size of its last row.
    """
    _release_memory()
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in balanced_slices(lengths, size):
            yield batch.slice(start, end - start)


def _release_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused, so the Arrow and NumPy allocators would each retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def balanced_slices(weights: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total weight of about `size`."""
    starts, _ = runs(counts_to_offsets(weights)[:-1] // size)
    return pairwise([*starts.tolist(), len(weights)])


def map_blocks(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `kernel` to each block of rows. It must return a dict of columns matching `schema`."""

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches, column, size):
            yield pa.record_batch(kernel(block))

    return rows.mapInArrow(apply_kernel, schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definitions, so executors need not have them installed."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def sum_over_tasks(
    rows: DataFrame, agg_fn: Callable[[Iterable[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Sum the vectors of length `size` that `agg_fn` computes from each task's rows.

    Vectors are shuffled as packed chunks and each chunk is summed incrementally, so the driver
    collects a single vector regardless of the number of tasks.
    """
    n_chunks = max(-(-size // _VECTOR_CHUNK_SIZE), 1)
    schema = "piece int, numbers binary"

    def pack(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
        payloads = pa.array([chunk.tobytes() for chunk in chunks.values()], pa.binary())
        return pa.record_batch(
            {"piece": pa.array([*chunks], pa.int32()), "numbers": payloads}
        )

    def sum_chunks(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
        sums = {}
        for batch in batches:
            for chunk_id, payload in zip(batch["piece"].to_pylist(), batch["numbers"]):
                sums[chunk_id] = sums.get(chunk_id, 0) + np.frombuffer(
                    payload.as_buffer()
                )
        return sums

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pack(
            dict(
                enumerate(np.array_split(agg_fn(batches).astype(np.float64), n_chunks))
            )
        )

    partials_df = rows.mapInArrow(aggregate_partition, schema).repartition("piece")
    totals_df = partials_df.mapInArrow(
        lambda batches: iter([pack(sum_chunks(batches))]), schema
    )
    sums = sum_chunks(totals_df.toArrow().to_batches())
    return (
        np.concatenate([sums[i] for i in range(n_chunks)]) if sums else np.zeros(size)
    )


def join_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each row of `wanted` to its document text on `doc_id`."""
    return split_by_candidate_keys(texts, wanted, "doc_id")[0].join(wanted, "doc_id")


def filter_by_doc_ids(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` is in `wanted`, for steps that need no particular partitioning.

    Up to `BROADCAST_IDS` ids are broadcast. Above that, the texts are prefiltered and shuffled.
    """
    ids, metrics = materialize_with_metrics(wanted.select("doc_id"), ids=count("*"))
    if metrics["ids"] <= BROADCAST_IDS:
        return texts.join(broadcast(ids), "doc_id", "semi")
    return split_by_candidate_keys(texts, ids, "doc_id")[0].join(ids, "doc_id", "semi")


def exclude_doc_ids(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate documents and drop those whose `doc_id` is in `excluded_df`, keeping all columns."""
    ids = materialize(excluded_df.select("doc_id"))
    candidates, unmatched = split_by_candidate_keys(
        deduplicate_documents(documents), ids, "doc_id"
    )
    return unmatched.union(
        candidates.join(ids, candidates["doc_id"] == ids["doc_id"], "anti")
    )
