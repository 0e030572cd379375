"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from touchline.session import is_local
from touchline.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint folder, valid until the application ends."""
    folder = _get_application_folder(
        spark.sparkContext.applicationId, _shared_folder(spark)
    )
    return f"{folder}/{uuid4().hex}"


class ScratchFolder:
    """A scratch path allocated lazily on the first `str()` call, so read-only use needs none."""

    def __init__(self, spark: SparkSession):
        self._spark, self._path = spark, ""

    @property
    def in_use(self) -> bool:
        return bool(self._path)

    def __str__(self) -> str:
        self._path = self._path or new_scratch_path(self._spark)
        return self._path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate its lineage by writing it to Parquet.

    This also gives Spark accurate size statistics, so it can broadcast a small result without
    shuffling the other side of a join, and fall back to a shuffle for a large one.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.options(**Location(rows.sparkSession, path).parquet_options()).parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently so stragglers do not leave executors idle."""
    writers = [inheritable_thread_target(df.sparkSession)(materialize) for df in dfs]
    with ThreadPoolExecutor(len(dfs)) as pool:
        futures = list(map(pool.submit, writers, dfs))
    return [future.result() for future in futures]


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_application_folder(application_id: str, shared_folder: str) -> str:
    name = f"touchline-{application_id}-{uuid4().hex[:8]}"
    return str(
        Location(SparkSession.active(), shared_folder).make_temporary_child(name)
    )
