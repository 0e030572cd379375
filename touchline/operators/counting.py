"""Row counts and running totals across multiple tables."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, lit


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table, including empty tables."""
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def count_rows_by_date(
    tables: Mapping[str, DataFrame], date_col: str, *group_cols: str
) -> DataFrame:
    """Count rows by `date_col` and `group_cols`, with one count column per table.

    A union followed by a single aggregation avoids a chain of outer joins.
    """
    tagged_dfs = (
        df.select(date_col, *group_cols, lit(name).alias("counted"))
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(date_col, *group_cols)
        .agg(*(count_if(col("counted") == name).alias(name) for name in tables))
        .filter(col(date_col).isNotNull())
    )


def compute_running_totals(
    daily_counts: DataFrame,
    date_col: str,
    first_date: date,
    last_date: date,
    opener: str,
) -> DataFrame:
    """Compute running totals of `count_rows_by_date` output for every date in the inclusive range.

    Dates before the `opener` column first exceeds zero are excluded from the totals and the output.
    The input has one row per date, so the number of dates bounds these unpartitioned windows.
    """
    count_cols = [name for name in daily_counts.columns if name != date_col]
    date_spine = daily_counts.sparkSession.range(
        (last_date - first_date).days + 1, numPartitions=1
    ).select(date_add(lit(first_date), col("id").cast("int")).alias(date_col))
    cumulative_window = Window.orderBy(date_col)
    return (
        daily_counts.filter(col(date_col) <= last_date)
        .join(date_spine, date_col, "full")
        .fillna(0, count_cols)
        .withColumn("opened", F.sum(opener).over(cumulative_window) > 0)
        .filter("opened")
        .select(
            date_col,
            *(F.sum(name).over(cumulative_window).alias(name) for name in count_cols)
        )
        .filter(col(date_col) >= first_date)
    )
