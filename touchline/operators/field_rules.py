"""Field-level validation rules. Each checks a single value, so errors can report a field path."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from touchline.operators.validation import not_one_of

_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
_IS_MISSING = "value_kind IN ('absent', 'null')"


@dataclass(frozen=True)
class FieldRule:
    """A rule for the values matching `patterns`: field paths where `[]` matches any array index.

    `is_broken` is a SQL predicate over a VARIANT `value`, its `value_kind` and its numeric form,
    `number`. `demand` is the requirement stated in the error message, and `found` is SQL describing
    the actual value. Pure numeric range checks also set `limits`, where None means unbounded.
    """

    name: str
    patterns: Sequence[str]
    is_broken: str
    demand: str
    found: str = """
        CASE value_kind WHEN 'absent' THEN 'no such key' WHEN 'object' THEN 'an object'
        WHEN 'list' THEN 'a list' ELSE coalesce(to_json(value), 'null') END"""
    limits: tuple[int, int | None] | None = None

    @property
    def asks_for_presence(self) -> bool:
        return self.is_broken == _IS_MISSING


def variant_to_number_sql(value: str) -> str:
    """Build SQL that casts a VARIANT to a double, also accepting decimal strings and booleans."""
    is_non_numeric = f"schema_of_variant({value}) = 'STRING' AND string({value}) NOT RLIKE r'{_DECIMAL_PATTERN}'"
    number = f"try_cast({value} AS double)"
    return f"IF({number} IS NULL OR ({is_non_numeric}), NULL, {number})"


def child_patterns(parents: str | Iterable[str], *keys: str) -> list[str]:
    """Return the path pattern for each key under each parent object."""
    parents = [parents] if isinstance(parents, str) else parents
    return [f"{parent}.{key}" for parent in parents for key in keys]


def required(*patterns: str, name: str = "required") -> FieldRule:
    """Require values to be present and non-null wherever their parent object or array exists."""
    return FieldRule(name, patterns, _IS_MISSING, "is required")


def allowed_values_rule(
    name: str, pattern: str, allowed_values: Sequence[str]
) -> FieldRule:
    requirement = f"must be one of {', '.join(allowed_values)}"
    return FieldRule(
        name, [pattern], not_one_of("string(value)", allowed_values), requirement
    )


def min_value_rule(name: str, minimum: int, *patterns: str) -> FieldRule:
    requirement = f"must be at least {minimum}"
    return FieldRule(
        name, patterns, f"number < {minimum}", requirement, limits=(minimum, None)
    )


def between(name: str, minimum: int, maximum: int, pattern: str) -> FieldRule:
    requirement = f"must lie between {minimum} and {maximum}"
    out_of_range = f"number NOT BETWEEN {minimum} AND {maximum}"
    return FieldRule(
        name, [pattern], out_of_range, requirement, limits=(minimum, maximum)
    )


def sum_equals_rule(name: str, pattern: str, total_key: str, formula: str) -> FieldRule:
    """Require `total_key` to equal a formula such as `won + lost` when all values are integers."""

    def integer_sql(key: str) -> str:
        number = variant_to_number_sql(f"variant_get(value, '$.{key}')")
        return f"try_cast(get(filter(array({number}), own -> own = rint(own)), 0) AS decimal(36))"

    expected = " ".join(
        token if token in "+-" else integer_sql(token) for token in formula.split()
    )
    actual = f"concat({integer_sql(total_key)}, ' against ', {expected})"
    requirement = f"must have {total_key} equal to {formula}"
    return FieldRule(
        name, [pattern], f"{integer_sql(total_key)} != {expected}", requirement, actual
    )


def error_sql(name: str, requirement: str, actual: str) -> str:
    """Build a SQL struct with the `rule_name` and `message` of an error at `field_path`."""
    subject = "IF(field_path = '', 'The document', field_path)"
    message = f"concat({subject}, ' ', {requirement}, '; found ', {actual}, '.')"
    return f"struct('{name}' AS rule_name, {message} AS message)"
