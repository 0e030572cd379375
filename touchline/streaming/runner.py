"""Run streaming queries with exactly-once table writes."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from touchline.session import (
    SHUFFLE_PARTITIONS,
    scoped_settings,
    get_shuffle_partitions,
)
from touchline.sources.filesystem import Location
from touchline.sources.table import MicroBatch
from touchline.workspace import Workspace

logger = logging.getLogger("touchline")

# State is unbounded without a watermark, so store it on disk. Session settings take precedence.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: process available data and stop, or keep running if `interval` is set."""

    files_per_batch: int | None = None
    interval: str | None = None


@dataclass(frozen=True)
class StreamSpec:
    """A streaming DataFrame and its micro-batch writer. `name` identifies the checkpoint.

    `write` takes a DataFrame and its `MicroBatch` and returns the number of rows written. Passing
    the `MicroBatch` to a `Table` makes the write idempotent when it is replayed after a restart.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, MicroBatch | None], int]
    output_mode: str = "update"


def run_streams(
    workspace: Workspace, trigger_config: TriggerConfig, *streams: StreamSpec
) -> dict[str, int]:
    """Run streams concurrently until all finish or one fails; return each one's output row count."""
    spark = workspace.spark
    row_counts = dict.fromkeys((stream.name for stream in streams), 0)
    queries = []
    state_settings = {
        name: spark.conf.get(name, value)
        for name, value in _STATE_STORE_SETTINGS.items()
    }
    try:
        # The number of state partitions is fixed when a stream first starts.
        with scoped_settings(
            spark, {**state_settings, SHUFFLE_PARTITIONS: get_shuffle_partitions(spark)}
        ):
            for stream in streams:
                queries.append(
                    _start_query(workspace, trigger_config, stream, row_counts)
                )
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
    for stream in streams:
        if not row_counts[stream.name]:
            # No micro-batch runs until the first file arrives, but readers expect the tables to exist.
            stream.write(spark.createDataFrame([], stream.rows.schema), None)
    return row_counts


def _start_query(
    workspace: Workspace,
    trigger_config: TriggerConfig,
    stream: StreamSpec,
    row_counts: dict[str, int],
) -> StreamingQuery:
    checkpoint = workspace.path(f"checkpoints/{stream.name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Location(workspace.spark, f"{checkpoint}/metadata").read_text()
        )["id"]
        with scoped_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            rows_written = stream.write(batch_df, MicroBatch(query_id, batch_id))
        if not rows_written:
            # A replayed batch is not rewritten, but it must be consumed for the state to be committed.
            batch_df.write.format("noop").mode("append").save()
        row_counts[stream.name] += rows_written
        logger.info("%s batch %d: %d rows", stream.name, batch_id, rows_written)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        stream.rows.writeStream.outputMode(stream.output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
