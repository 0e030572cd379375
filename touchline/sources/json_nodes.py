"""Flatten landed JSON into one row (a *node*) per value, with its path and original JSON type.

Schema-based decoding cannot distinguish a missing key, a null and a type mismatch, and it drops
unknown keys. This module repartitions the files, parses them as VARIANT and expands them level by
level with no further shuffle. A constant lookup of path specs gives the expected type at each path.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from touchline.functions.columns import lookup
from touchline.session import get_task_count
from touchline.sources.landing import is_single_json_value, top_folder
from touchline.sources.schemas import DOUBLE, INT, LONG, TEXT, field_types
from touchline.sources.scratch import materialize_with_metrics

# Must be set while nodes are planned and computed. For duplicate keys, the last value is kept.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# The `item_index` of the file-level node.
WHOLE_FILE_INDEX = -1

_SCALAR_TYPE_NAMES = {
    TEXT: "text",
    DOUBLE: "number",
    INT: "whole number",
    LONG: "whole number",
}
_PATH_SPEC_SCHEMA = (
    "struct<expected string, fields map<string, int>, element int, plain array<string>>"
)

# Matches the next non-standard NaN or Infinity token after the previous match, skipping strings.
_NON_FINITE_PATTERN = (
    r'\G((?:[^"NI-]++|-(?!I)|"(?:[^"\\]++|\\.)*+")*+)(?:NaN|-?Infinity)'
)

# Levels of schemaless JSON to expand before checking whether any nested values remain.
_LEVELS_PER_PASS = 4


@dataclass(frozen=True)
class DocumentSchema:
    """The `schema` of the documents in `folders`, using the source's key names.

    If `listed`, a file may hold an array of documents. `wrapped` keys may hold an array of objects
    instead of a single object.
    """

    folders: Sequence[str]
    schema: StructType
    listed: bool = False
    wrapped: Sequence[str] = ()


class SchemaPathIndex:
    """Numbers every place that the shapes describe, such as `hourly.rain[]` in a weather file.

    Without `scalars`, only described values that can hold further keys are visited: an object's
    `plain` keys, those of plain values and of lists of them, are passed over, as are absent keys.
    """

    def __init__(self, doc_schemas: Iterable[DocumentSchema], scalars: bool = True):
        self.shapes = list(doc_schemas)
        self.depth = 0
        self.scalars = scalars
        self._places: list[dict] = []
        self._numbers: dict[tuple[DocumentSchema, str], int] = {}
        for doc_schema in self.shapes:
            self._describe(doc_schema, "", doc_schema.schema, 0)

    def numbers(self, doc_schema: DocumentSchema, patterns: Iterable[str]) -> list[int]:
        return [self._numbers[doc_schema, pattern] for pattern in patterns]

    def expected(self, doc_schema: DocumentSchema) -> dict[str, str]:
        """Return the expected type for each path pattern in a document schema."""
        path_ids = {
            pattern: path_id
            for (owner, pattern), path_id in self._numbers.items()
            if owner == doc_schema
        }
        return {
            pattern: self._places[path_id]["expected"]
            for pattern, path_id in path_ids.items()
        }

    def described(self) -> Column:
        """Look up a node's spec by `place`: its `expected` type and `fields` or `element` path ids."""
        return get(
            from_json(lit(json.dumps(self._places)), f"array<{_PATH_SPEC_SCHEMA}>"),
            "place",
        )

    def _describe(
        self, doc_schema: DocumentSchema, pattern: str, data_type: DataType, depth: int
    ) -> int:
        path_id = self._numbers[doc_schema, pattern] = len(self._places)
        self._places.append(spec := {"expected": _SCALAR_TYPE_NAMES.get(data_type)})
        self.depth = max(self.depth, depth)
        if isinstance(data_type, StructType):
            spec["expected"], spec["fields"] = "object", {}
            for key, field_type in field_types(data_type).items():
                path = f"{pattern}.{key}".lstrip(".")
                spec["fields"][key] = self._describe(
                    doc_schema, path, field_type, depth + 1
                )
            spec["plain"] = [
                key
                for key, child_id in spec["fields"].items()
                if self._is_plain(child_id)
            ]
        element_type = data_type if pattern in doc_schema.wrapped else None
        if isinstance(data_type, ArrayType):
            spec["expected"], element_type = "list", data_type.elementType
        if element_type is not None and (
            self.scalars or element_type not in _SCALAR_TYPE_NAMES
        ):
            spec["element"] = self._describe(
                doc_schema, f"{pattern}[]", element_type, depth + 1
            )
        return path_id

    def _is_plain(self, number: int) -> bool:
        return self._places[number].keys().isdisjoint(("fields", "element"))


def variant_kind_sql(value: str) -> str:
    """Build SQL that classifies a VARIANT as absent, null, object, list, text, number or boolean."""
    return f"""CASE coalesce(left(to_json({value}), 1), '')
        WHEN '' THEN 'absent' WHEN 'n' THEN 'null' WHEN '{{' THEN 'object' WHEN '[' THEN 'list'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        WHEN '"' THEN IF(schema_of_variant({value}) = 'STRING', 'text', 'null')
        ELSE 'number' END"""


def nodes(
    files: DataFrame,
    path_index: SchemaPathIndex,
    keep: str = "true",
    skip: str = "false",
) -> DataFrame:
    """Flatten files into nodes with `item_index`, `field_path`, `place`, `value` and `value_kind`.

    Each declared key that `path_index` visits gets a node with its path id in `place`; unknown keys
    get a null `place`. Values of the wrong type are not expanded. Paths start with a dot, and dots,
    brackets and backslashes within keys are backslash-escaped. NaN and infinities become null.

    Each file also gets a node at `WHOLE_FILE_INDEX`. If the file contains no document, that node
    has a null kind and the file's text as its value. Nodes that fail the `keep` predicate are
    dropped early, before their kind is known. Nodes that match `skip` are dropped without being
    expanded; `skip` only sees the kind of an object or list once its children have their own nodes.
    """
    schemas_by_folder = {
        folder: doc_schema
        for doc_schema in path_index.shapes
        for folder in doc_schema.folders
    }
    # Scans split by compressed size and never within a row group, however much JSON it contains.
    repartitioned = files.repartition(
        get_task_count(files.sparkSession), "file_path", "modified_at"
    )
    df = _parse_documents(repartitioned, schemas_by_folder, path_index)
    spec = when(col("is_open"), path_index.described())
    for _ in range(path_index.depth):
        df = _expand_nodes(df.withColumn("spec", spec), keep, path_index.scalars)
        df = df.filter(f"({skip}) IS NOT TRUE")
    return _with_value_kinds(df.filter(keep)).drop("is_open")


def leaves(df: DataFrame) -> DataFrame:
    """Expand every node into its leaf values, at any depth."""
    is_open = "value_kind IN ('object', 'list') AND length(to_json(value)) > 2"
    schemaless_spec = expr(
        "struct(CAST(map() AS map<string, int>) AS fields, -1 AS element)"
    )
    result = None
    while True:
        for _ in range(_LEVELS_PER_PASS):
            with_spec = df.withColumn("spec", when(expr(is_open), schemaless_spec))
            df = _with_value_kinds(_expand_nodes(with_spec, keep="spec IS NULL")).drop(
                "is_open"
            )
        df, metrics = materialize_with_metrics(
            df.selectExpr("*", f"({is_open}) IS TRUE AS is_open"),
            open=count_if("is_open"),
        )
        leaf_nodes = df.filter("NOT is_open").drop("is_open")
        result = leaf_nodes if result is None else result.union(leaf_nodes)
        if not metrics["open"]:
            return result
        df = df.filter("is_open")


def _parse_documents(
    files: DataFrame,
    schemas_by_folder: Mapping[str, DocumentSchema],
    path_index: SchemaPathIndex,
) -> DataFrame:
    text = col("file_text")
    has_non_finite = text.contains("NaN") | text.contains("Infinity")
    sanitized = when(
        has_non_finite, regexp_replace(text, _NON_FINITE_PATTERN, "$1null")
    ).otherwise(text)
    allows_array = lookup(
        {folder: doc_schema.listed for folder, doc_schema in schemas_by_folder.items()},
        top_folder(),
    )
    kind = when(text.rlike(r"\A\s*\{"), "object").when(
        allows_array & text.rlike(r"\A\s*\["), "list"
    )
    parsed = when(
        kind.isNotNull() & is_single_json_value(text), try_parse_json(sanitized)
    )
    root_ids = {
        folder: path_index.numbers(doc_schema, [""])[0]
        for folder, doc_schema in schemas_by_folder.items()
    }
    file_node = f"""struct(
        {WHOLE_FILE_INDEX} AS item_index, int(NULL) AS place,
        CAST(IF(parsed IS NULL, file_text, NULL) AS variant) AS value,
        IF(parsed IS NULL, NULL, kind) AS value_kind)"""
    document_nodes = f"""transform(
        coalesce(try_cast(parsed AS array<variant>), array_compact(array(parsed))),
        (item, number) -> struct(
            number AS item_index, root AS place, item AS value, string(NULL) AS value_kind))"""
    return (
        files.withColumns({"kind": kind, "root": lookup(root_ids, top_folder())})
        .withColumn("parsed", parsed)
        .selectExpr(
            "file_path",
            "modified_at",
            f"inline(array({file_node}) || {document_nodes})",
        )
        .selectExpr("*", "'' AS field_path", "place IS NOT NULL AS is_open")
    )


def _with_value_kinds(df: DataFrame) -> DataFrame:
    """Fill in `value_kind` for new nodes. This serializes the whole value, so it is done last."""
    is_new = f"value_kind IS NULL AND item_index != {WHOLE_FILE_INDEX}"
    return df.withColumn(
        "value_kind", expr(f"IF({is_new}, {variant_kind_sql('value')}, value_kind)")
    )


def _expand_nodes(df: DataFrame, keep: str, scalars: bool = True) -> DataFrame:
    """Expand one level: mark each node closed and add the children its `spec` allows as open nodes."""

    def node_sql(path_suffix: str, path_id: str, value: str, kind: str = "") -> str:
        return f"""struct(
            field_path || {path_suffix} AS field_path, {path_id} AS place, {value} AS value,
            {kind or "string(NULL)"} AS value_kind, {not kind} AS is_open)"""

    escaped_key = (
        r"IF(spec.fields[key] IS NULL, regexp_replace(key, r'[.\[\\]', r'\\$0'), key)"
    )
    parent_kind = "nvl2(members, 'object', nvl2(items, 'list', value_kind))"
    parent_node = f"IF({keep}, array({node_sql(repr(''), 'place', 'value', parent_kind)}), array())"
    field_node = node_sql(f"'.' || {escaped_key}", "spec.fields[key]", "members[key]")
    all_keys = "array_union(map_keys(spec.fields), map_keys(members))"
    keys = all_keys if scalars else "array_except(map_keys(members), spec.plain)"
    fields = f"transform({keys}, key -> {field_node})"
    element_node = node_sql("'[' || number || ']'", "spec.element", "item")
    elements = f"transform(items, (item, number) -> {element_node})"
    return df.selectExpr(
        "*",
        "IF(spec.fields IS NULL, NULL, try_cast(value AS map<string, variant>)) AS members",
        "IF(spec.element IS NULL, NULL, try_cast(value AS array<variant>)) AS items",
    ).selectExpr(
        "file_path",
        "modified_at",
        "item_index",
        f"inline({parent_node} || coalesce({fields}, {elements}, array()))",
    )
