"""Record validation rules as Spark SQL predicates, and the error threshold that aborts a load."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    format_string,
    greatest,
    lit,
    when,
)

from touchline.functions.columns import collect_sorted, or_empty
from touchline.operators.keyed import get_top_n_per_key

logger = logging.getLogger("touchline")

# A load is aborted when the fraction of invalid records is strictly above this threshold.
MAX_ERROR_RATE = 0.25
SAMPLE_SIZE = 5

# Maps each rule name to its violation predicate. A null result is not a violation.
Rules = Mapping[str, str]


@dataclass(frozen=True)
class BatchValidationResult:
    """Total and invalid record counts for one batch."""

    total: int
    invalid: int

    @property
    def aborted(self) -> bool:
        return self.invalid > MAX_ERROR_RATE * self.total

    @property
    def counts(self) -> dict[str, int]:
        return {"checked": self.total, "rejected": self.invalid}


def missing(*values: str) -> str:
    """Build SQL testing whether any value is null. Fields of a null struct count as null."""
    return f"({' OR '.join(f'{value} IS NULL' for value in values)})"


def is_incomplete(struct_col: str, *fields: str) -> str:
    """Build SQL testing whether an optional struct is present but any of `fields` is null."""
    return f"({struct_col} IS NOT NULL AND {missing(*(f'{struct_col}.{name}' for name in fields))})"


def not_one_of(value: str, allowed_values: Iterable[str]) -> str:
    """Build SQL testing whether `value` is not in `allowed_values`, which must be plain words."""
    return f"{value} NOT IN ({', '.join(map(repr, allowed_values))})"


def any_rule_violated(rules: Rules) -> str:
    """Build SQL testing whether at least one rule is violated."""
    return " OR ".join(f"({condition})" for condition in rules.values())


def passes_rules(rules: Rules) -> Column:
    """Return a non-null boolean column that is true when a record violates no rules."""
    return expr(f"({any_rule_violated(rules)}) IS NOT TRUE")


def check(df: DataFrame, rules: Rules) -> DataFrame:
    """Add `is_valid` and `errors`, the sorted names of the violated rules."""
    errors_sql = ", ".join(
        f"IF({rules[name]}, '{name}', NULL)" for name in sorted(rules)
    )
    validated = df.selectExpr("*", f"array_compact(array({errors_sql})) AS errors")
    return validated.selectExpr("*", "size(errors) = 0 AS is_valid")


def validate_batch(validated: DataFrame, id_col: str) -> BatchValidationResult:
    """Count the invalid records in a batch and log a sample with their errors."""
    result = BatchValidationResult(
        *validated.agg(count("*"), count_if(~col("is_valid"))).first()
    )
    if result.invalid:
        rejected = validated.filter(~col("is_valid")).select(id_col, "errors")
        sample = rejected.orderBy(id_col).take(SAMPLE_SIZE)
        logger.log(
            logging.ERROR if result.aborted else logging.WARNING,
            "%d of %d records are invalid: %s (and %d more)",
            result.invalid,
            result.total,
            "; ".join(f"{id_col} {key}: {', '.join(errors)}" for key, errors in sample),
            result.invalid - len(sample),
        )
    return result


def summarize_batches(
    validated: DataFrame, batch_col: str, id_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Return one row per batch with its error rate, abort status and first few errors."""
    totals = validated.groupBy(batch_col).agg(
        count("*").alias("total_count"),
        count_if("is_valid").alias("valid_count"),
        count_if(~col("is_valid")).alias("invalid_count"),
    )
    error_line = format_string("- %s: %s", id_col, array_join("errors", ", "))
    samples = (
        get_top_n_per_key(
            validated.filter(~col("is_valid")),
            [batch_col],
            order_by,
            SAMPLE_SIZE,
            "place",
        )
        .groupBy(batch_col)
        .agg(
            collect_sorted(id_col, "place").alias("sample_ids"),
            collect_sorted(error_line, "place").alias("complaints"),
        )
    )
    error_rate = col("invalid_count") / col("total_count")
    omitted_count = greatest(col("invalid_count") - SAMPLE_SIZE, lit(0))
    header = format_string(
        "%s: %d records, %d valid, %d invalid (%.1f%%)",
        when(error_rate > MAX_ERROR_RATE, "Load stopped").otherwise("Load accepted"),
        "total_count",
        "valid_count",
        "invalid_count",
        100 * error_rate,
    )
    footer = when(omitted_count > 0, format_string("... and %d more", omitted_count))
    return totals.join(samples, batch_col, "left").select(
        *totals.columns,
        error_rate.alias("error_rate"),
        (error_rate > MAX_ERROR_RATE).alias("aborted"),
        or_empty("sample_ids").alias("sample_ids"),
        omitted_count.alias("more_errors"),
        concat_ws("\n", header, "complaints", footer).alias("summary"),
    )
