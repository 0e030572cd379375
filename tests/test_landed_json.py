"""Located errors and extra fields. The faulty files are deliberately corrupted for the tests."""

import json
import random
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    format_string,
    lit,
    size,
    spark_partition_id,
    struct,
    to_json,
)

from tests.support import json_walk
from tests.support.datasets import Dataset, Inputs, collect_sorted_tuples
from tests.support.samples import KICKOFF, file, weather
from touchline.matches.rules import MATCH_RULES
from touchline.operators.validation import check
from touchline.quality.located import (
    CHECKED_SHAPES,
    QUARANTINED_FILES,
    find_suspect_nodes,
    find_file_errors,
    screen_landed_files,
)
from touchline.quality.queries import landed_file_errors
from touchline.raw.extras import (
    EXTRA_FIELDS,
    SHAPES,
    summarize_field_usage,
    keep_extra_fields,
)
from touchline.raw.queries import landed_extra_fields
from touchline.sources.json_nodes import SchemaPathIndex, nodes
from touchline.sources.landing import to_source_schema
from touchline.standings.rules import STANDINGS_RULES
from touchline.weather.rules import WEATHER_RULES
from touchline.workspace import Workspace

EDGE_CASE_TEXTS = [
    *(
        "",
        "[]",
        "{}",
        "null",
        "7",
        "{} {}",
        "{}]",
        "{'id': 1}",
        '[null, 5, {}, [{"x": 1}]]',
    ),
    '{"id": "x", "id": 4, "odds": {"a": 1, "a": [2]}, "odds": {"b": 1, "b": null}}',
    '{"latitude": 1e999, "longitude": -0.0, "wide": 123456789012345678901234567890.5}',
    '{"status": "OVER", "matchday": false, "score": {"winner": "", "duration": "regular"}}',
    '{"score": [{"fullTime": {"home": -1, "note": "late"}}, 3, [{"hidden": 1}]]}',
    '{"odds": ' + '{"deep": [' * 9 + "1" + "]}" * 9 + "}",
]


@pytest.fixture(scope="module")
def spoiled(spark, data_root, tmp_path_factory) -> Inputs:
    """Build inputs from the original landed files, corrupted copies and edge-case texts."""
    rng = random.Random(4)
    inputs = Inputs(spark, tmp_path_factory.mktemp("spoiled"))
    raw_files = Dataset(spark, data_root / "sf0.01").table("raw_files")
    paths = (row["file_path"].replace(".json", " again.json") for row in raw_files)
    texts = (json_walk.spoiled(row["file_text"], rng) for row in raw_files)
    inputs.add("raw_files", *raw_files)
    inputs.add(
        "raw_files", *(file(*pair) for pair in zip(paths, texts) if "again" in pair[0])
    )
    for folder in json_walk.SCHEMAS:
        edge_cases = (
            file(f"{folder}/odd{n}.json", text)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        )
        inputs.add("raw_files", *edge_cases)
    return inputs


def walk_raw_files(inputs: Dataset, walk) -> list[tuple]:
    files = inputs.table("raw_files")
    return sorted(
        result for row in files for result in walk(row["file_path"], row["file_text"])
    )


def test_file_errors_match_python_reference(spark, spoiled):
    errors = collect_sorted_tuples(landed_file_errors(spark, spoiled.folder))
    assert [row[:-1] for row in errors] == walk_raw_files(spoiled, json_walk.errors_in)
    assert (
        len({row[3] for row in errors}) == 17 and len({row[4] for row in errors}) == 8
    )
    assert all(
        message and message.startswith(path) for _, _, path, _, _, message in errors
    )


def test_only_suspect_nodes_are_selected_for_validation(inputs):
    payloads = {
        "1": weather(rain=[0, None, 2.5]),
        "2": weather(rain=[0, "1.5", -2]) | {"new": 1},
    }
    raw_files = (
        file(f"weather_archive/{key}.json", payload)
        for key, payload in payloads.items()
    )
    suspect_df = find_suspect_nodes(
        inputs.frame("raw_files", *raw_files), SchemaPathIndex(CHECKED_SHAPES)
    )
    assert collect_sorted_tuples(suspect_df, "file_path", "field_path") == [
        ("weather_archive/2.json", ".hourly.rain[1]"),
        ("weather_archive/2.json", ".hourly.rain[2]"),
    ]


def test_errors_in_edge_case_arrays_match_python_reference(inputs):
    values = [
        *(
            "[]",
            "[null]",
            "[1, null]",
            '["a", null]',
            '["a"]',
            '["null"]',
            '["NaN"]',
            '["1e3"]',
        ),
        *(
            "[-60, 60]",
            "[60.01]",
            "[-1e-9]",
            "[1.5, 2.0]",
            "[1e999]",
            "[NaN]",
            "[true]",
            "[[1]]",
        ),
        *("[[]]", "[{}]", '[1, "a"]', '"[1]"', "{}", "1", "1e999", "null"),
    ]
    for key in ("time", "temperature_2m", "rain", "weathercode"):
        texts = (
            f'{{"latitude": {value}, "hourly": {{"{key}": {value}}}}}'
            for value in values
        )
        paths = (f"weather_archive/{key}{i}.json" for i in range(len(values)))
        inputs.add("raw_files", *map(file, paths, texts))
    errors = collect_sorted_tuples(landed_file_errors(inputs.spark, inputs.folder))
    assert [row[:-1] for row in errors] == walk_raw_files(inputs, json_walk.errors_in)


def test_extra_fields_match_python_reference(spark, spoiled):
    extras = collect_sorted_tuples(landed_extra_fields(spark, spoiled.folder))
    assert (
        extras == walk_raw_files(spoiled, json_walk.extras_in)
        and len({row[3] for row in extras}) == 6
    )


def test_extra_field_search_skips_scalars_declared_in_schema(inputs):
    payload = {
        "id": 1,
        "status": "FINISHED",
        "homeTeam": {"id": 2, "kit": "red"},
        "odds": 1.5,
    }
    files_df = inputs.frame("raw_files", file("match_data/1.json", payload))
    nodes_df = nodes(files_df, SchemaPathIndex(SHAPES, scalars=False)).filter(
        "field_path != ''"
    )
    assert collect_sorted_tuples(nodes_df, "field_path", "value_kind") == [
        (".homeTeam", "object"),
        (".homeTeam.kit", "text"),
        (".odds", "number"),
    ]


def test_values_are_not_serialized_during_flattening(inputs, capsys):
    files_df = inputs.frame("raw_files")
    nodes(
        files_df, SchemaPathIndex(SHAPES, scalars=False), keep="place IS NULL"
    ).explain()
    schema_lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "schemaOfVariant" in line
    ]
    assert len(schema_lines) == 1 and "Generate" not in schema_lines[0]


def test_single_partition_input_is_flattened_in_parallel(inputs):
    raw_files = (file(f"match_data/{i}.json", {"odds": i}) for i in range(400))
    files_df = inputs.frame("raw_files", *raw_files).coalesce(1)
    odds_df = nodes(files_df, SchemaPathIndex(SHAPES, scalars=False)).filter(
        "field_path = '.odds'"
    )
    counts_df = odds_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    partition_sizes = [count for _, count in collect_sorted_tuples(counts_df)]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 100


@pytest.mark.parametrize(
    ("folder", "table", "rules"),
    [
        ("match_data", "match_docs", MATCH_RULES),
        ("weather_archive", "weather_docs", WEATHER_RULES),
        ("standings_data", "standings_docs", STANDINGS_RULES),
    ],
)
def test_file_and_row_validation_agree_for_well_typed_files(
    dataset, folder, table, rules
):
    df = (
        Workspace.scratch(dataset.spark, dataset.folder)
        .input(table)
        .drop("competition_id")
    )
    payload = struct(*df.columns).cast(
        to_source_schema(df.schema, camel_case=table != "weather_docs")
    )
    path = format_string(f"{folder}/%s.json", df.columns[0])
    file_cols = {
        "file_path": path,
        "modified_at": lit(KICKOFF),
        "file_text": to_json(payload),
    }
    files_df = check(df, rules).withColumns(file_cols)
    file_errors = defaultdict(set)
    for path, rule in collect_sorted_tuples(
        find_file_errors(files_df), "file_path", "rule_name"
    ):
        file_errors[path].add(rule)
    row_errors = {
        path: set(errors)
        for path, errors in collect_sorted_tuples(files_df, "file_path", "errors")
    }
    assert any(row_errors.values())
    assert all(
        file_errors[path] == expected
        for path, expected in row_errors.items()
        if "type" not in file_errors[path]
    )


def test_invalid_files_are_quarantined_with_their_errors(inputs, tmp_path):
    invalid_json = json.dumps(
        weather(rain=[0, "1.5", -2, "lots"]) | {"latitude": None}, indent=2
    )
    folder = tmp_path / "landing" / "weather_archive"
    folder.mkdir(parents=True)
    for name, text in {"1": json.dumps(weather()), "2": invalid_json, "3": ""}.items():
        (folder / f"{name}.json").write_text(text)
    workspace = replace(inputs.workspace, landing=str(folder.parent))

    result = screen_landed_files(workspace)

    assert collect_sorted_tuples(result.rows, "message") == [
        ("The file holds no JSON document.",),
        ("hourly.rain[2] must be at least 0; found -2.",),
        ('hourly.rain[3] must be a number; found "lots".',),
        ("latitude is required; found null.",),
    ]
    counts = [
        result.counts[f"weather_archive.{name}"]
        for name in ("checked", "valid", "faulty")
    ]
    assert counts == [3, 1, 2] and result.counts["match_data.checked"] == 0
    quarantined_df = workspace.read(QUARANTINED_FILES).select(
        "file_text", size("errors")
    )
    assert collect_sorted_tuples(quarantined_df) == [("", 1), (invalid_json, 3)]


def test_extra_field_load_is_idempotent_and_reports_new_fields(inputs):
    next_day = KICKOFF + timedelta(days=1)
    referees = [{"id": 1, "badge": "gold"}, {"badge": "silver"}]
    inputs.add("raw_files", file("match_data/1.json", {"id": 1, "referees": referees}))
    inputs.add(
        "raw_files",
        file("match_data/2.json", {"id": 2}),
        file("match_data/3.json", "{"),
    )
    first_run = keep_extra_fields(inputs.workspace)
    assert first_run.counts == {"read": 2, "failed": 1, "field": 2, "skipped": 0}
    failed_df = inputs.workspace.read(EXTRA_FIELDS).filter("outcome = 'failed'")
    assert collect_sorted_tuples(failed_df, "file_path", "unreadable_text") == [
        ("match_data/3.json", "{")
    ]

    commits = inputs.commits()
    assert keep_extra_fields(inputs.workspace).counts["skipped"] == 3
    assert inputs.commits() == commits

    inputs.add(
        "raw_files",
        file("match_data/3.json", {"referees": referees[1:], "[7]": 1}, next_day),
    )
    usage_df = summarize_field_usage(keep_extra_fields(inputs.workspace).rows)
    assert [
        (*row[1:5], row[5].day, row[6].day) for row in collect_sorted_tuples(usage_df)
    ] == [
        ("\\[7]", "number", 1, 1, 6, 6),
        ("referees[].badge", "text", 3, 2, 5, 6),
    ]
