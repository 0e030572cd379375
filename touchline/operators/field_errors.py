"""Apply field rules to typed records and report each nested violation with its field path.

Structs and arrays are traversed by a single SQL expression generated from the schema. It visits
only the values referenced by a rule and requires no shuffle or Python UDF.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    FractionalType,
    StructType,
)

from touchline.functions.numbers import finite_sql
from touchline.operators.field_rules import FieldRule, error_sql, variant_to_number_sql


class _Place(NamedTuple):
    """A schema node: SQL for its `value` and `path`, and the `pattern` that rules match it by."""

    value: str
    path: str
    pattern: str
    stored: DataType
    spelled: DataType

    def children(self) -> list["_Place"]:
        """Return a node for each field of a struct or of the top-level row."""
        return [
            _Place(
                f"{self.value}.`{field.name}`" if self.pattern else f"`{field.name}`",
                (
                    f"{self.path} || '.{field.name}'"
                    if self.pattern
                    else f"'{field.name}'"
                ),
                (
                    f"{self.pattern}.{rule_field.name}"
                    if self.pattern
                    else rule_field.name
                ),
                field.dataType,
                rule_field.dataType,
            )
            for field, rule_field in zip(self.stored, self.spelled, strict=True)
        ]


def find_field_errors(
    df: DataFrame,
    rules: Sequence[FieldRule],
    keys: Sequence[str],
    rule_schema: StructType | None = None,
) -> DataFrame:
    """Return one row per rule violation, with `keys`, `field_path`, `rule_name` and `message`.

    `rule_schema` is the schema of `df` with the field names used by the rules, if those differ;
    reported paths use the names in `df`. NaN and infinite values are treated as null. For nested
    missing values, only the outermost is reported.
    """
    root = _Place("", "", "", df.schema, rule_schema or df.schema)
    patterns = {pattern for rule in rules for pattern in rule.patterns}
    checks_sql = ", ".join(
        f"""IF(pattern IN ({", ".join(map(repr, rule.patterns))}) AND ({rule.is_broken}),
               {error_sql(rule.name, repr(rule.demand), rule.found)}, NULL)"""
        for rule in rules
    )
    values_sql = _array_values_sql(root, patterns)
    return (
        df.selectExpr(f"struct({', '.join(keys)}) AS keys", f"inline({values_sql})")
        .selectExpr("*", f"{variant_to_number_sql('value')} AS number")
        .selectExpr("keys", "field_path", f"inline(array_compact(array({checks_sql})))")
        .select("keys.*", "field_path", "rule_name", "message")
    )


def _matching_values_sql(node: _Place, patterns: Collection[str]) -> list[str]:
    """Build SQL arrays of the values at or below `node` that match any of the patterns."""
    arrays = [f"array({_rule_input_sql(node)})"] if node.pattern in patterns else []
    if any(
        pattern.startswith((f"{node.pattern}.", f"{node.pattern}["))
        for pattern in patterns
    ):
        arrays.append(
            f"IF({node.value} IS NULL, array(), {_array_values_sql(node, patterns)})"
        )
    return arrays


def _array_values_sql(node: _Place, patterns: Collection[str]) -> str:
    if isinstance(node.stored, StructType):
        arrays = (
            sql
            for child in node.children()
            for sql in _matching_values_sql(child, patterns)
        )
        return f"concat({', '.join(arrays)})"
    item, index = (f"{name}_{node.pattern.count('[')}" for name in ("item", "index"))
    types = node.stored.elementType, node.spelled.elementType
    element = _Place(
        item, f"{node.path} || '[' || {index} || ']'", f"{node.pattern}[]", *types
    )
    arrays = ", ".join(_matching_values_sql(element, patterns))
    return f"flatten(transform({node.value}, ({item}, {index}) -> concat({arrays})))"


def _rule_input_sql(node: _Place) -> str:
    """Build the SQL struct that a `FieldRule` evaluates. Objects keep only their atomic fields."""
    value = node.value
    kind = "plain"
    variant = "CAST(NULL AS variant)"
    if isinstance(node.stored, ArrayType):
        kind = "list"
    elif isinstance(node.stored, StructType):
        kind = "object"
        fields = zip(node.spelled.names, node.children())
        atomic_fields = [
            f"'{key}', {child.value}"
            for key, child in fields
            if isinstance(child.stored, AtomicType)
        ]
        variant = (
            f"to_variant_object(named_struct({', '.join(atomic_fields)}))"
            if atomic_fields
            else variant
        )
    else:
        value = finite_sql(value) if isinstance(node.stored, FractionalType) else value
        variant = f"CAST({value} AS variant)"
    return f"""struct('{node.pattern}' AS pattern, {node.path} AS field_path,
        IF({value} IS NULL, 'null', '{kind}') AS value_kind,
        IF({value} IS NULL, NULL, {variant}) AS value)"""
