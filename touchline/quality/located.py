"""Report field-level validation errors in landed JSON documents.

The checks in `screening` run on typed rows, where a value of the wrong type has already become
null. These checks run on the raw files and produce errors such as

    hourly.rain[3]   type   text   hourly.rain[3] must be a number; found "lots".
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, inline, sort_array, struct

from touchline.matches.rules import MATCH_FIELD_RULES
from touchline.operators.field_rules import FieldRule, error_sql, variant_to_number_sql
from touchline.session import scoped_settings
from touchline.sources import landing
from touchline.sources.json_nodes import (
    PARSER_SETTINGS,
    WHOLE_FILE_INDEX,
    SchemaPathIndex,
    DocumentSchema,
    nodes,
)
from touchline.sources.schemas import MATCH, SEASON, WEATHER, extend_schema
from touchline.sources.scratch import materialize
from touchline.standings.rules import STANDINGS_FIELD_RULES
from touchline.standings.store import SOURCE_STANDINGS
from touchline.weather.rules import WEATHER_FIELD_RULES
from touchline.workspace import JobResult, TableSpec, Workspace, job

QUARANTINED_FILES = TableSpec("screened/landed_files", partition_by=("folder",))

# A season's winner can be of any type, so the validation schemas omit it.
CHECKED_SHAPES: dict[DocumentSchema, Sequence[FieldRule]] = {
    DocumentSchema(
        (landing.MATCH_FOLDER,),
        landing.to_source_schema(extend_schema(MATCH, season=SEASON), camel_case=True),
        listed=True,
    ): MATCH_FIELD_RULES,
    DocumentSchema(
        (landing.ARCHIVE_FOLDER, landing.FORECAST_FOLDER),
        landing.to_source_schema(WEATHER),
    ): WEATHER_FIELD_RULES,
    DocumentSchema(
        (landing.STANDINGS_FOLDER,),
        landing.to_source_schema(
            extend_schema(SOURCE_STANDINGS, season=SEASON), camel_case=True
        ),
    ): STANDINGS_FIELD_RULES,
}
CHECKED_FOLDERS = [folder for schema in CHECKED_SHAPES for folder in schema.folders]

_IS_MISTYPED = """
    value_kind NOT IN ('absent', 'null') AND NOT CASE expected
        WHEN 'number' THEN number IS NOT NULL
        WHEN 'whole number' THEN (number = rint(number)) IS TRUE
        ELSE value_kind = expected END"""
_TYPE_ERROR_MESSAGE = (
    "'must be ' || decode(expected, 'text', '', 'object', 'an ', 'a ') || expected"
)

# Regex character classes matching the `to_json` output for a finite number of each type.
_NUMERIC_CHARACTERS = {"number": "-0-9.E", "whole number": "-0-9"}


def find_file_errors(files: DataFrame) -> DataFrame:
    """Return the `value_kind` and error `message` per file, `item_index`, `field_path` and `rule_name`.

    In addition to the record rules, this reports `type` errors and `unreadable` files, which contain
    no document. A type error suppresses other errors for that value, and only the outermost missing
    field is reported. The result must be evaluated with `PARSER_SETTINGS` applied.
    """
    path_index = SchemaPathIndex(CHECKED_SHAPES)
    checks = ", ".join(
        f"""IF(place IN ({", ".join(map(str, path_index.numbers(schema, rule.patterns)))})
               AND ({rule.is_broken}),
               {error_sql(rule.name, repr(rule.demand), rule.found)}, NULL)"""
        for schema, rules in CHECKED_SHAPES.items()
        for rule in rules
    )
    unreadable = "struct('unreadable' AS rule_name, 'The file holds no JSON document.' AS message)"
    errors = f"""CASE
        WHEN value_kind IS NULL THEN array({unreadable})
        WHEN {_IS_MISTYPED} THEN array({error_sql("type", _TYPE_ERROR_MESSAGE, FieldRule.found)})
        ELSE array_compact(array({checks})) END"""
    return (
        find_suspect_nodes(files, path_index)
        .withColumn("expected", path_index.described()["expected"])
        .selectExpr(
            "*",
            f"IF(value_kind = 'null', NULL, {variant_to_number_sql('value')}) AS number",
        )
        .withColumn("field_path", expr("substr(field_path, 2)"))
        .selectExpr("*", f"inline({errors})")
        .withColumn(
            "item_index", expr(f"IF(item_index = {WHOLE_FILE_INDEX}, 0, item_index)")
        )
        .select(
            "file_path",
            "item_index",
            "field_path",
            "rule_name",
            "value_kind",
            "message",
        )
    )


def find_suspect_nodes(files: DataFrame, path_index: SchemaPathIndex) -> DataFrame:
    """Return the JSON `nodes` of the checked files, skipping those a cheap precheck proves valid."""
    path_ids_by_check = defaultdict(list)
    for schema, rules in CHECKED_SHAPES.items():
        expected_types = path_index.expected(schema)
        for pattern in expected_types:
            path_ids_by_check[
                _node_precheck_sql(pattern, expected_types, rules)
            ] += path_index.numbers(schema, [pattern])
    when_clauses = (
        f"WHEN place IN ({', '.join(map(str, ids))}) THEN {check}"
        for check, ids in path_ids_by_check.items()
    )
    # `place` is null for unknown keys, which always pass, and for whole-file nodes.
    unindexed_check = f"item_index != {WHOLE_FILE_INDEX} OR value_kind IS NOT NULL"
    passes_precheck = (
        f"CASE WHEN place IS NULL THEN {unindexed_check} {' '.join(when_clauses)} END"
    )
    return nodes(
        files.filter(landing.is_json_in_folders(*CHECKED_FOLDERS)),
        path_index,
        skip=passes_precheck,
    )


@job
def screen_landed_files(workspace: Workspace) -> JobResult:
    """Validate all landed match, weather and standings files and return the `find_file_errors` rows.

    Overwrites the quarantine table with the invalid files, each unchanged and with its `errors`.
    Also counts the checked, valid and invalid files in each folder.
    """
    files = workspace.landed(*CHECKED_FOLDERS).filter(
        landing.is_json_in_folders(*CHECKED_FOLDERS)
    )
    with scoped_settings(workspace.spark, PARSER_SETTINGS):
        errors = find_file_errors(files)
        error_list = sort_array(collect_list(struct(*errors.columns[1:]))).alias(
            "errors"
        )
        errors_by_file = materialize(errors.groupBy("file_path").agg(error_list))
    table = workspace.table(QUARANTINED_FILES)
    folder = landing.top_folder().alias("folder")
    # Semi join first so that only the invalid files are read again.
    invalid_files = files.join(errors_by_file, "file_path", "semi")
    table.replace(invalid_files.join(errors_by_file, "file_path").select("*", folder))

    total_counts, invalid_counts = (
        dict(df.groupBy(folder).count().collect()) for df in (files, errors_by_file)
    )
    counts = {}
    for name in CHECKED_FOLDERS:
        total = total_counts.get(name, 0)
        invalid = invalid_counts.get(name, 0)
        counts |= {
            f"{name}.checked": total,
            f"{name}.valid": total - invalid,
            f"{name}.faulty": invalid,
        }
    return JobResult(table.read().select("file_path", inline("errors")), counts)


def _node_precheck_sql(
    pattern: str, expected_types: Mapping[str, str], rules: Sequence[FieldRule]
) -> str:
    """Build a SQL predicate that is true only for valid nodes at `pattern`, though it may miss some.

    Arrays of scalars are checked as a whole to avoid exploding their elements into nodes.
    """
    node_type = expected_types[pattern]
    element_pattern = f"{pattern}[]"
    node_rules, element_rules = (
        [rule for rule in rules if path in rule.patterns]
        for path in (pattern, element_pattern)
    )
    if not _are_range_or_required_rules(node_rules):
        return "false"
    if node_type in _NUMERIC_CHARACTERS:
        number = "try_cast(to_json(value) AS double)"
        is_number = rf"to_json(value) RLIKE r'\A[{_NUMERIC_CHARACTERS[node_type]}]+\z'"
        condition = " AND ".join(
            [is_number, *_range_conditions(number, number, node_rules)]
        )
    elif node_type == "text":
        condition = "schema_of_variant(value) = 'STRING'"
    else:
        condition = f"nvl2(value_kind, true, {_array_precheck_sql(expected_types.get(element_pattern), element_rules)})"
    is_optional = not any(rule.asks_for_presence for rule in node_rules)
    return f"IF(value IS NULL OR is_variant_null(value), {is_optional}, {condition})"


def _array_precheck_sql(element_type: str | None, rules: Sequence[FieldRule]) -> str:
    """Build the precheck predicate for an unexploded array from the rules for its elements."""
    if not _are_range_or_required_rules(rules):
        return "false"
    if element_type == "text":
        conditions = ["schema_of_variant(value) = 'ARRAY<STRING>'"]
    elif element_type in _NUMERIC_CHARACTERS:
        numbers = "from_json(to_json(value), 'array<double>')"
        is_numeric_array = rf"to_json(value) RLIKE r'\A\[[{_NUMERIC_CHARACTERS[element_type]},nul]*\]\z'"
        range_checks = _range_conditions(
            f"array_min({numbers})", f"array_max({numbers})", rules
        )
        conditions = [is_numeric_array, *range_checks]
    else:
        return "false"
    if any(rule.asks_for_presence for rule in rules):
        conditions.append(
            "NOT exists(try_cast(value AS array<string>), own -> own IS NULL)"
        )
    return " AND ".join(conditions)


def _are_range_or_required_rules(rules: Sequence[FieldRule]) -> bool:
    return all(rule.limits or rule.asks_for_presence for rule in rules)


def _range_conditions(
    min_expr: str, max_expr: str, rules: Sequence[FieldRule]
) -> list[str]:
    bounds = [rule.limits for rule in rules if rule.limits]
    lower_checks = [f"{min_expr} >= {lower}" for lower, _ in bounds]
    return lower_checks + [
        f"{max_expr} <= {upper}" for _, upper in bounds if upper is not None
    ]
