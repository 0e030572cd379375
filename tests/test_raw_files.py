import os
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_size

from tests.support.brute_force import (
    get_nested_field,
    finite_or_none,
    parse_json_objects,
)
from tests.support.datasets import assert_same_rows, collect_sorted_tuples
from tests.support.samples import KICKOFF, file, match
from touchline.raw import queries
from touchline.raw.catalog import register_raw_tables
from touchline.raw.convert import convert_files, build_raw_table_spec
from touchline.raw.formats import MATCH_FILES
from touchline.serving.documents import sync_summaries
from touchline.sources.landing import decode_objects, filter_json_files, read_folder
from touchline.sources.schemas import LONG, struct
from touchline.streaming.files import convert_arriving_files
from touchline.streaming.queries import stream_file_convert
from touchline.weather.readings import MEASURES


def take(value, *names: str) -> dict:
    return {name: get_nested_field(value, name) for name in names}


def map_nullable(items, convert):
    return None if items is None else [convert(item) for item in items]


def try_parse_int(text):
    return int(text) if re.fullmatch(r"[0-9]{1,18}", text or "") else None


def try_parse_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def match_rows(key, documents):
    def parse_referee(referee):
        nationality = get_nested_field(referee, "nationality")
        nationality_text = "None" if nationality is None else nationality
        return {**take(referee, "id", "name", "type"), "nationality": nationality_text}

    for index, document in enumerate(documents):
        score = document.get("score")
        score = next(iter(score), None) if isinstance(score, list) else score
        yield {
            "item_index": index,
            "id": document.get("id"),
            "utc_date": document.get("utcDate"),
            "status": document.get("status"),
            "home_team_id": get_nested_field(document, "homeTeam", "id"),
            "away_team_id": get_nested_field(document, "awayTeam", "id"),
            "home_goals": get_nested_field(score, "fullTime", "home"),
            "away_goals": get_nested_field(score, "fullTime", "away"),
            "referees": map_nullable(document.get("referees"), parse_referee),
        }


def weather_rows(key, documents):
    [document] = documents
    hourly = document.get("hourly")
    yield {
        "match_id": try_parse_int(key),
        **{
            name: finite_or_none(document.get(name))
            for name in ("latitude", "longitude")
        },
        "hour_texts": get_nested_field(hourly, "time"),
        **{
            name: map_nullable(
                get_nested_field(hourly, name), lambda x: finite_or_none(x) or 0
            )
            for name in MEASURES
        },
    }


def standings_rows(key, documents):
    [document] = documents
    for group_index, group in enumerate(document.get("standings") or []):
        for entry_index, entry in enumerate(get_nested_field(group, "table") or []):
            yield {
                "group_index": group_index,
                "entry_index": entry_index,
                "fetch_date": try_parse_date(document.get("fetchDate")),
                "competition_id": try_parse_int(document.get("competitionId")),
                "season_id": get_nested_field(document, "season", "id"),
                "standing_type": (
                    "TOTAL" if group.get("type") is None else group["type"]
                ),
                "table_position": get_nested_field(entry, "position"),
                "team_id": get_nested_field(entry, "team", "id"),
                "team_name": get_nested_field(entry, "team", "name"),
                "played_games": get_nested_field(entry, "playedGames"),
                **take(entry, "form", "won", "draw", "lost", "points"),
                "goals_for": get_nested_field(entry, "goalsFor"),
                "goals_against": get_nested_field(entry, "goalsAgainst"),
                "goal_difference": get_nested_field(entry, "goalDifference"),
            }


def discussion_rows(key, documents):
    def parse_comment(item):
        return item and take(item, "id", "body", "score", "author", "created_utc")

    def parse_thread(item):
        header = take(
            item, "thread_type", "thread_id", "created_utc", "score", "num_comments"
        )
        return item and {
            **header,
            "comments": map_nullable(item.get("comments"), parse_comment),
        }

    for index, document in enumerate(documents):
        yield {
            "item_index": index,
            **take(
                document,
                "match_id",
                "match_date",
                "home_team",
                "away_team",
                "competition",
            ),
            "threads": map_nullable(document.get("threads"), parse_thread),
            "thread_texts": map_nullable(
                document.get("threads"), lambda item: take(item, "title", "body")
            ),
        }


READERS = {
    "match_data": match_rows,
    "weather_archive": weather_rows,
    "weather_forecast": weather_rows,
    "standings_data": standings_rows,
    "discussion_data": discussion_rows,
}


def read_files(dataset):
    """Yield (folder, key, rows) for each JSON file; rows is None if the file cannot be parsed."""
    for raw_file in dataset.table("raw_files"):
        path = re.fullmatch(r"([^/]*)/([^/]*)\.json", raw_file["file_path"])
        if path and path[1] in READERS:
            folder, key = path.groups()
            lists_allowed = folder in ("match_data", "discussion_data")
            documents = parse_json_objects(raw_file["file_text"], lists_allowed)
            rows = None if documents is None else READERS[folder](key, documents)
            yield folder, key, map_nullable(
                rows, lambda row: {"file_path": path[0], **row}
            )


@pytest.mark.parametrize(
    ("query", "reader", "store", "store_key"),
    [
        (queries.match_convert, match_rows, "match_docs", "id"),
        (queries.weather_convert, weather_rows, "weather_docs", "match_id"),
        (queries.standings_convert, standings_rows, "standings_docs", "file_name"),
        (queries.discussion_convert, discussion_rows, "discussion_docs", "match_id"),
    ],
)
def test_conversion_matches_python_reference(dataset, query, reader, store, store_key):
    stored_keys = {
        str(row[store_key]).removesuffix(".json") for row in dataset.table(store)
    }
    expected = [
        row
        for folder, key, rows in read_files(dataset)
        if READERS[folder] is reader and key not in stored_keys
        for row in rows or []
    ]
    assert_same_rows(dataset.run(query), expected)


def test_streaming_conversion_reports_counts_per_folder(dataset):
    counts = defaultdict(lambda: Counter(converted=0, failed=0, rows_written=0))
    for folder, _, rows in read_files(dataset):
        counts[folder]["failed" if rows is None else "converted"] += 1
        counts[folder]["rows_written"] += len(rows or [])
    expected = [
        {"folder": folder, **folder_counts} for folder, folder_counts in counts.items()
    ]
    assert_same_rows(dataset.run(stream_file_convert), expected)


def test_conversion_is_incremental_on_rerun(inputs):
    inputs.add("match_docs", match(1))
    inputs.add(
        "raw_files",
        file("match_data/1.json", {"id": 1}),
        file("match_data/2.json", [{"id": 2}, {"id": 2}]),
        file("match_data/3.json", []),
        file("match_data/4.json", '{"id": 4, "utcDa'),
    )
    first_run = convert_files(inputs.workspace, MATCH_FILES)
    assert first_run.counts == {
        "converted": 2,
        "failed": 1,
        "rows_written": 2,
        "skipped": 1,
    }
    failed_df = inputs.workspace.read(build_raw_table_spec(MATCH_FILES)).filter(
        "outcome = 'failed'"
    )
    assert collect_sorted_tuples(failed_df, "unreadable_text") == [
        ('{"id": 4, "utcDa',)
    ]

    commits = inputs.commits()
    assert convert_files(inputs.workspace, MATCH_FILES).counts["skipped"] == 4
    assert inputs.commits() == commits

    inputs.add(
        "raw_files", file("match_data/4.json", {"id": 4}, KICKOFF + timedelta(days=1))
    )
    assert collect_sorted_tuples(
        convert_files(inputs.workspace, MATCH_FILES).rows, "id"
    ) == [(2,), (2,), (4,)]


def test_reads_landing_folder_in_batch_and_streaming_modes(inputs, tmp_path):
    folder = tmp_path / "landing area" / "match_data"
    folder.mkdir(parents=True)
    workspace = replace(inputs.workspace, landing=str(folder.parent))
    assert convert_arriving_files(workspace).rows.isEmpty()

    (folder / "5 (copy).json").write_text(
        '{\n "id": 5,\n "venue": "Süd"\n}', encoding="utf-8"
    )
    (folder / "6.json.tmp").write_text('{"id": 6}')
    converted_df = convert_files(workspace, MATCH_FILES).rows
    assert collect_sorted_tuples(converted_df, "file_path", "venue") == [
        ("match_data/5 (copy).json", "Süd")
    ]

    assert collect_sorted_tuples(convert_arriving_files(workspace).rows) == [
        ("match_data", 1, 0, 1)
    ]
    (folder / "7.json").write_text("<html>busy</html>")
    assert collect_sorted_tuples(convert_arriving_files(workspace).rows) == [
        ("match_data", 1, 1, 1)
    ]


def test_folder_and_table_sources_agree_on_empty_and_hidden_files(
    spark, inputs, tmp_path
):
    texts = {
        "match_data/1.json": "",
        "match_data/2.json": "{}",
        "match_data/_3.json": "{}",
    }
    texts |= {"match_data/.4.json": "[{}, {}]", "match_summaries/empty.md": ""}
    inputs.add("raw_files", *(file(path, text) for path, text in texts.items()))
    for path, text in texts.items():
        (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / path).write_text(text)
    folders = {
        "landing": str(tmp_path / "landing"),
        "warehouse": str(tmp_path / "other"),
    }
    for workspace in (inputs.workspace, replace(inputs.workspace, **folders)):
        counts = convert_files(workspace, MATCH_FILES).counts
        assert counts == {"converted": 3, "failed": 1, "rows_written": 4, "skipped": 0}
        assert collect_sorted_tuples(
            sync_summaries(workspace).rows, "doc_id", "article"
        ) == [("empty", "")]
    for _ in range(2):
        assert collect_sorted_tuples(convert_arriving_files(workspace).rows) == [
            ("match_data", 3, 1, 4)
        ]


def test_read_folder_opens_only_selected_files(spark, tmp_path):
    for path in ("match_data/1.json", "match_data/2.json", "weather_archive/1.json"):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(path)
    files_df = filter_json_files(
        read_folder(spark, str(tmp_path), ["match_data"]), "match_data"
    )
    (tmp_path / "match_data/2.json").unlink()
    assert files_df.count() == 2
    selected_df = files_df.join(spark.sql("SELECT '1' AS file_key"), "file_key", "semi")
    assert collect_sorted_tuples(selected_df, "file_text") == [("match_data/1.json",)]


def test_decode_objects_accepts_same_inputs_as_python_parser(spark):
    tokens = [*"{}[],: ", "null", '"id":', '{"id":4}', '"reached":true', "'a'"]
    texts = [
        "".join(sequence)
        for size in range(5)
        for sequence in product(tokens, repeat=size)
    ]
    texts += [
        '[null,{"id":4}]',
        '[{"id":4},5]',
        '[[{"id":4}]]',
        '{"id":4},"score":{"home":1}',
    ]
    decoded = decode_objects("text", struct(id=LONG))
    df = spark.createDataFrame(pa.table({"text": texts})).select(
        "text", array_size(decoded)
    )
    parsed = ((text, parse_json_objects(text)) for text in texts)
    assert dict(collect_sorted_tuples(df)) == {
        t: None if docs is None else len(docs) for t, docs in parsed
    }


def test_reregistering_updates_catalog_tables(spark, inputs):
    workspace = replace(
        inputs.workspace, warehouse=os.path.relpath(inputs.warehouse / "a b")
    )
    inputs.add("match_docs", match(1))
    assert register_raw_tables(workspace, prefix="trial_").counts["matches"] == 1
    inputs.add("match_docs", match(2))
    result = register_raw_tables(workspace, prefix="trial_")
    assert result.counts == {
        "matches": 2,
        "weather": 0,
        "standings": 0,
        "discussions": 0,
    }
    assert collect_sorted_tuples(spark.sql("SELECT id FROM trial_matches")) == [
        (1,),
        (2,),
    ]
