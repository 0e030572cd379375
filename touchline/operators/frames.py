"""Conversions between single-row DataFrames and Python values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create one row of literals or expressions without `createDataFrame`'s Python worker."""
    columns = (lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def measure(rows: DataFrame, **aggregates: Column) -> dict:
    """Compute aggregates over all rows and return them as a dict keyed by name."""
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return rows.agg(*agg_exprs).first().asDict()
