"""Select, rank, deduplicate and upsert rows by key."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    expr,
    max_by,
    min_by,
    struct,
)

from touchline.functions.columns import ColumnOrName
from touchline.operators.joins import split_by_candidate_keys
from touchline.sources.scratch import materialize_with_metrics

# Maximum number of duplicate keys to broadcast. Each key carries two additional numbers.
MAX_BROADCAST_KEYS = 1_000_000


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the highest `order_by` value for each key. Nulls sort lowest.

    Implemented as an aggregation, so it shuffles only one row per key and input task, and also
    works on streaming DataFrames.
    """
    return _select_one_per_key(df, keys, order_by, max_by)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the lowest `order_by` value for each key; see `get_latest_per_key`."""
    return _select_one_per_key(df, keys, order_by, min_by)


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key by dense rank, stored in `rank_col`. Ties share a rank.

    For limits up to 1,000, Spark also applies the limit before the shuffle (WindowGroupLimit), so a
    hot key shuffles only `n` rows from each input task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, dense_rank().over(window)).filter(col(rank_col) <= n)


def rank_descending(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank rows per key by non-null `score_cols`, descending. Ties share a rank and leave a gap.

    The window sorts only each key's distinct scores rather than all of its rows.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, score_cols))
    tie_count = col("count")
    ranks = (
        df.groupBy(*keys, *score_cols)
        .count()
        .select(
            *keys,
            *score_cols,
            (F.sum(tie_count).over(window) - tie_count + 1).cast("int").alias(rank_col),
        )
    )
    return df.join(ranks, [*keys, *score_cols])


def collect_latest_values(df: DataFrame, column: ColumnOrName, n: int) -> list:
    """Collect the `n` highest distinct non-null values into a list for use in pruning filters."""
    distinct_values = df.select(column).toDF("value").dropna().distinct()
    return [row.value for row in distinct_values.orderBy(desc("value")).take(n)]


def filter_new_keys(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `existing`."""
    return incoming.join(existing.select(*keys), list(keys), "anti").selectExpr(
        *incoming.columns
    )


def upsert_by_key(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all incoming rows plus the existing rows whose key is not in `incoming`."""
    return filter_new_keys(existing, incoming, keys).unionByName(incoming)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop duplicates, assuming rows with the same integer `key` are identical.

    Duplicates are detected from the key column alone, so most unique rows skip the shuffle.
    """
    candidates, unique_rows = split_by_candidate_keys(
        df, df.groupBy(key).count().filter("count > 1"), key
    )
    return unique_rows.union(candidates.distinct())


def deduplicate_parquet_scan(
    scan: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Deduplicate a direct Parquet scan like `deduplicate_by_key`, without shuffling full rows.

    A pass over the key column selects the file and row index to keep for each duplicate key, and
    the other duplicates are filtered out as they are read. With more than `max_keys` duplicate
    keys, this falls back to shuffling the candidate duplicates.
    """
    row_id = expr(
        "struct(xxhash64(_metadata.file_path) AS file, _metadata.row_index AS row)"
    )
    indexed = scan.withColumn("_address", row_id)
    key_stats = indexed.groupBy(key).agg(
        F.min("_address").alias("_kept"), count("*").alias("_count")
    )
    duplicate_keys, metrics = materialize_with_metrics(
        key_stats.filter("_count > 1"), keys=count("*")
    )
    if metrics["keys"] > max_keys:
        return deduplicate_by_key(scan, key)
    joined = indexed.join(broadcast(duplicate_keys), key, "left")
    return joined.filter("_kept IS NULL OR _kept = _address").selectExpr(*scan.columns)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Drop duplicates from a stream, assuming rows with the same `key` are identical.

    Streaming `dropDuplicates` shuffles every row, so a heavily duplicated key would overload one
    task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def value_count_exprs(column: str, values: Sequence[str]) -> dict[str, Column]:
    """Build a count aggregate for each of the given values of a column."""
    return {value: count_if(col(column) == value) for value in values}


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable,
) -> DataFrame:
    value_cols_sql = ", ".join(name for name in df.columns if name not in keys)
    selected_row = agg_func(expr(f"struct({value_cols_sql})"), struct(*order_by)).alias(
        "chosen"
    )
    columns = (name if name in keys else f"chosen.{name}" for name in df.columns)
    return df.groupBy(*keys).agg(selected_row).selectExpr(*columns)
