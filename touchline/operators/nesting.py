"""Helpers for reshaping arrays of structs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import transform, when

from touchline.functions.columns import select_struct_fields


def split_struct_array(
    df: DataFrame, source_col: str, target_col: str, fields: Sequence[str]
) -> DataFrame:
    """Move `fields` from the structs in `source_col` to a new parallel array, `target_col`."""
    remaining_fields = [
        name
        for name in df.schema[source_col].dataType.elementType.names
        if name not in fields
    ]
    return df.withColumns(
        {
            source_col: transform(
                source_col,
                lambda item: when(
                    item.isNotNull(), select_struct_fields(item, *remaining_fields)
                ),
            ),
            target_col: transform(
                source_col, lambda item: select_struct_fields(item, *fields)
            ),
        }
    )
