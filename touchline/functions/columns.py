"""Small helpers for building expressions over structs and arrays."""

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    lit,
    sort_array,
    try_element_at,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def fields(struct: ColumnOrName, *names: str, **aliases: str) -> list[Column]:
    """Extract struct fields as named columns; pass `new="old"` to rename a field."""
    pairs = [*((name, name) for name in names), *aliases.items()]
    if isinstance(struct, str):
        return [expr(f"{struct}.{old} AS {new}") for new, old in pairs]
    return [struct[old].alias(new) for new, old in pairs]


def select_struct_fields(struct: ColumnOrName, *names: str, **aliases: str) -> Column:
    """Build a non-null struct of the selected fields; a null input yields null fields."""
    return F.struct(*fields(struct, *names, **aliases))


def all_of(*conditions: Column) -> Column:
    return reduce(and_, conditions)


def any_of(*conditions: Column) -> Column:
    return reduce(or_, conditions)


def or_empty(array: ColumnOrName) -> Column:
    """Replace a null array with an empty one."""
    return coalesce(to_column(array), F.array())


def has_elements(array: ColumnOrName) -> Column:
    """Check whether an array is neither null nor empty."""
    return coalesce(array_size(to_column(array)) > 0, lit(False))


def lookup(mapping: Mapping, key: ColumnOrName) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing."""
    map_column = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_column, to_column(key))


def collect_sorted(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate a group's values into an array, sorted ascending by `order_by` with nulls first."""
    keys = [to_column(key).alias(f"key_{index}") for index, key in enumerate(order_by)]
    return sort_array(collect_list(F.struct(*keys, to_column(value).alias("value"))))[
        "value"
    ]
