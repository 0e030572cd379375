"""Helpers for time series stored as parallel arrays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from touchline.functions.numbers import finite_sql


def explode_series(
    df: DataFrame,
    keep_cols: Sequence[str],
    struct_col: str,
    axis: str,
    series: Sequence[str],
    gaps_as_zero: bool = False,
) -> DataFrame:
    """Explode the `axis` array in `struct_col` to one row per `position`, with each series' value.

    A gap is a null or non-finite element. Series shorter than the axis are always padded with
    nulls, and longer ones are truncated. Only the axis is exploded; the other arrays are accessed
    by index, so series unused downstream are pruned from the scan.
    """

    def element_sql(name: str) -> str:
        value = finite_sql(f"get({name}, position)")
        zero_filled = f"coalesce({value}, IF(position < array_size({name}), 0, NULL))"
        return f"{zero_filled if gaps_as_zero else value} AS {name}"

    return (
        df.selectExpr(
            *keep_cols, *(f"{struct_col}.{name} AS {name}" for name in (axis, *series))
        )
        .selectExpr(*keep_cols, *series, f"posexplode({axis}) AS (position, {axis})")
        .selectExpr(*keep_cols, "position", axis, *map(element_sql, series))
    )
