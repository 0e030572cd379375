"""Spark session setup.

The library also works with an externally created session: no result depends on the session's time
zone or ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a call site for every Column makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, and a class loader per session slows code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Split skewed join partitions even if that adds a shuffle downstream.
SKEW_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Applied only if not already set by the caller or the cluster.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, these timestamps have statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("touchline")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_defaults(spark, _SQL_DEFAULTS | SKEW_DEFAULTS)
    spark.conf.set(SHUFFLE_PARTITIONS, get_shuffle_partitions(spark))
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default SQL setting that is not already set in the session."""
    for name, value in defaults.items():
        spark.conf.set(name, spark.conf.get(name, None) or value)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def scoped_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap partition discovery parallelism to avoid one listing task per directory."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return scoped_settings(spark, {setting: get_task_count(spark)})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, defaulting to one per core in local mode."""
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for work that is more expensive than its input size suggests."""
    return max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
