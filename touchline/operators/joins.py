"""Join helpers with no built-in Spark equivalent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    last,
    lit,
    min_by,
    pmod,
    posexplode_outer,
    struct,
    when,
)

from touchline.session import get_task_count

# Maximum size of the bitmap filter in 64-bit words (33 million bits), regardless of key count.
SIEVE_WORDS = 1 << 19

_MAX_PARTITIONS = 2**31 - 1


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither side is broadcast. Use when both grow with the input.

    Spark estimates table size from compressed files and counts an exploded array as one row, so a
    table estimated at a few megabytes can exceed driver memory.
    """
    return rows.hint("merge")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str] | Column, how: str = "inner"
) -> DataFrame:
    """Join to a lookup aggregated by the join key without losing skew join optimization.

    Adaptive query execution splits a hot key across tasks only if both sides are shuffled for the
    join, and a side already grouped by that key is not. A no-op `coalesce` discards the known
    partitioning, at the cost of one extra shuffle of the aggregated rows.
    """
    return rows.join(lookup.coalesce(_MAX_PARTITIONS), on, how)


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread: Column
) -> DataFrame:
    """Left join to a lookup with one row per key, salting the keys with the hash `spread`.

    Each lookup row is replicated once per salt value that occurs with its key: once for a typical
    key, and up to once per task for a hot key. `rows` is read twice.
    """
    salted = rows.withColumn("_salt", pmod(spread, get_task_count(rows.sparkSession)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidates, whose integer `key` may be in `keys`, and definite non-matches.

    Only the candidates then need a shuffle to join with `keys`. Membership is tested against a
    fixed-size broadcast bitmap, so the false positive rate grows with the number of keys.
    """
    word_index = expr(f"pmod(shiftright(xxhash64(bigint({key})), 6), {SIEVE_WORDS})")
    mask = expr(f"shiftleft(1L, int(xxhash64(bigint({key})) & 63))")
    bitmap = broadcast(
        keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    is_candidate = (word_index == bitmap["word"]) & (
        mask.bitwiseAND(bitmap["bits"]) != 0
    )
    return rows.join(bitmap, is_candidate, "semi"), rows.join(
        bitmap, is_candidate, "anti"
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_date: str,
    right_date: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Join each left row to the right row with the same key and the latest strictly earlier date.

    Ties on key and date are resolved by the lowest `tie_break`; unmatched left rows get nulls.
    Both sides are first aggregated to one timeline row per key and date, so each window partition
    is bounded by the number of dates rather than the number of rows.
    """
    value_cols = [name for name in right.columns if name not in keys]
    left_dates = left.select(*keys, left_date, lit(True).alias("_asked"))
    right_values = right.select(
        *keys,
        col(right_date).alias(left_date),
        struct(*value_cols).alias("_answer"),
        struct(right_date, *tie_break).alias("_preference"),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(left_date)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = (
        left_dates.unionByName(right_values, allowMissingColumns=True)
        .dropna(subset=[*keys, left_date])
        .groupBy(*keys, left_date)
        .agg(
            F.max("_asked").alias("_asked"),
            min_by("_answer", "_preference").alias("_answer"),
        )
        .withColumn("_answer", last("_answer", ignorenulls=True).over(preceding_window))
        .filter("_asked")
    )
    return left.join(timeline, [*keys, left_date], "left").select(
        *left.columns, "_answer.*"
    )


def lookup_first_match(
    rows: DataFrame, key: str, candidates: Column, lookup: DataFrame, on: str
) -> DataFrame:
    """Match each row's `candidates` array against `lookup`, which must be unique by column `on`.

    Returns one row per key with `attempt`, the 1-based position of the first matching candidate,
    and the matching lookup row's columns. All of these are null if nothing matches.
    """
    value_cols = [name for name in lookup.columns if name != on]
    exploded = rows.select(key, posexplode_outer(candidates).alias("_index", on))
    match_position = when(col("_found"), col("_index") + 1)
    first_match = min_by(struct(*value_cols), match_position)
    return (
        lookup_join(exploded, lookup.withColumn("_found", lit(True)), on, "left")
        .groupBy(key)
        .agg(F.min(match_position).alias("attempt"), first_match.alias("_answer"))
        .select(key, "attempt", "_answer.*")
    )
