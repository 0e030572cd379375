"""Report field-level errors for delivered and stored documents that fail validation.

A validation run only lists the violated rules, and `required` alone covers about twenty fields.
This module checks each rejected document field by field:

    matches   81723   referees[1].name   required   referees[1].name is required; found null.

The record rules are applied first as a filter, so the cost scales with the number of rejections.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_if, regexp_replace, struct

from touchline.discussions.threads import THREAD_FIELD_RULES
from touchline.leagues.rules import LEAGUE_FIELD_RULES
from touchline.matches.rules import MATCH_FIELD_RULES
from touchline.operators.field_errors import find_field_errors
from touchline.quality.screening import VALIDATORS, threads_with_comments
from touchline.sources.landing import to_source_schema
from touchline.standings.rules import STANDINGS_FIELD_RULES
from touchline.weather.rules import WEATHER_FIELD_RULES
from touchline.workspace import JobResult, TableSpec, Workspace, job

REJECTION_ERRORS = TableSpec("screened/errors", partition_by=("kind",))

# Document kind -> (key column, field rules, whether the rules use the source's camelCase names).
_VALIDATION_CONFIG_BY_KIND = {
    "matches": ("fetch_id", MATCH_FIELD_RULES, True),
    "leagues": ("fetch_id", LEAGUE_FIELD_RULES, False),
    "weather": ("match_id", WEATHER_FIELD_RULES, False),
    "standings": ("file_name", STANDINGS_FIELD_RULES, True),
    "threads": ("thread_id", THREAD_FIELD_RULES, False),
}


def find_rejection_errors(validated: DataFrame, kind: str) -> DataFrame:
    """Return `kind`, `document_key`, `field_path`, `rule_name` and `message` for each rejection error.

    A document's rule names match its `errors` exactly. Thread comments are indexed best first.
    """
    key, rules, camel_case = _VALIDATION_CONFIG_BY_KIND[kind]
    rejected = validated.filter("NOT is_valid").drop("is_valid", "errors")
    source_schema = (
        to_source_schema(rejected.schema, camel_case=True) if camel_case else None
    )
    return find_field_errors(rejected, rules, [key], source_schema).selectExpr(
        f"'{kind}' AS kind",
        f"string({key}) AS document_key",
        "field_path",
        "rule_name",
        "message",
    )


@job
def explain_rejections(workspace: Workspace) -> JobResult:
    """Overwrite the rejection errors table with the errors for all five document kinds."""
    validators = VALIDATORS | {"threads": threads_with_comments}
    error_dfs = (
        find_rejection_errors(validators[kind](workspace), kind)
        for kind in _VALIDATION_CONFIG_BY_KIND
    )
    table = workspace.table(REJECTION_ERRORS)
    rows_written = table.replace(reduce(DataFrame.union, error_dfs))
    return JobResult(table.read(), {"errors": rows_written})


def causes(errors: DataFrame) -> DataFrame:
    """Count `documents` and `errors` per `kind`, `field` and `rule_name`, to help prioritize fixes.

    `field` is the field path without array indices. `sole_cause` counts the documents with no
    other rejection cause, and `example_key` is the smallest document key in the group.
    """
    field = regexp_replace("field_path", r"\[\d+\]", "[]").alias("field")
    cause = struct("field", "rule_name", "count")
    return (
        errors.groupBy("kind", "document_key", field, "rule_name")
        .count()
        # The size of each collected list is bounded by the rule set.
        .groupBy("kind", "document_key")
        .agg(collect_list(cause).alias("causes"))
        .selectExpr(
            "kind", "document_key", "size(causes) = 1 AS alone", "inline(causes)"
        )
        .groupBy("kind", "field", "rule_name")
        .agg(
            count("*").alias("documents"),
            F.sum("count").alias("errors"),
            count_if("alone").alias("sole_cause"),
            F.min("document_key").alias("example_key"),
        )
    )
