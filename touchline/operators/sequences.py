"""Order-dependent operations on keys with too many rows for a single task.

Each key's rows are range-partitioned into consecutive slices. Window functions run within a slice,
and state from earlier slices is propagated through a summary table with one row per key and slice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from touchline.sources.scratch import materialize


def assign_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Add a `slice` number that is non-decreasing in `order_by` order within each key.

    Slices are roughly equal in size: a small key spans one or two, while a hot key spans many.
    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    range_cols = [*keys, *order_by]
    partitioned = (
        df.repartitionByRange(num_slices, *range_cols)
        if num_slices
        else df.repartitionByRange(*range_cols)
    )
    return materialize(partitioned.withColumn("slice", spark_partition_id()))


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `state_cols` (null-safe) to one row per run.

    Adds a 1-based `run_number`, `row_count`, `run_start` (the first row's value in the first
    `order_by` column) and `next_start` (the next run's start; null for the last run).
    """
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    state_changed = ~col("state").eqNullSafe(lag("state").over(slice_window))
    partial_runs = (
        assign_range_slices(
            df.select(*keys, *order_by, *state_cols), keys, order_by, num_slices
        )
        .withColumn("state", struct(*state_cols))
        .withColumn("piece", count_if(state_changed).over(slice_window))
        .groupBy(*keys, "slice", "piece", "state")
        .agg(F.min(order_by[0]).alias("run_start"), count("*").alias("row_count"))
    )

    # A run spans a slice boundary if the slice starts in the state the previous one ended in.
    key_window = Window.partitionBy(*keys).orderBy("slice")
    continues_run = (
        col("opening").eqNullSafe(lag("closing").over(key_window)).cast("int")
    )
    run_offset = F.sum(col("pieces") - continues_run).over(key_window) - col("pieces")
    offsets = (
        partial_runs.groupBy(*keys, "slice")
        .agg(
            F.max("piece").alias("pieces"),
            min_by("state", "piece").alias("opening"),
            max_by("state", "piece").alias("closing"),
        )
        .select(*keys, "slice", run_offset.alias("runs_before"))
    )
    runs = materialize(
        partial_runs.join(offsets, [*keys, "slice"])
        .groupBy(
            *keys, (col("runs_before") + col("piece")).alias("run_number"), "state"
        )
        .agg(
            F.min("run_start").alias("run_start"), F.sum("row_count").alias("row_count")
        )
    )
    next_runs = runs.select(
        *keys,
        (col("run_number") - 1).alias("run_number"),
        col("run_start").alias("next_start")
    )
    return runs.join(next_runs, [*keys, "run_number"], "left").select(
        *keys, "run_number", "state.*", "run_start", "next_start", "row_count"
    )
