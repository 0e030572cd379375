"""Incremental jobs must match a full rebuild and leave unaffected files unchanged."""

import json
import os
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from hashlib import sha256
from itertools import count

import pytest

from tests.support.datasets import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.samples import (
    KICKOFF,
    delivery,
    entry,
    file,
    match,
    standings,
    weather,
)
from touchline.matches.processed import MATCHES, transform_matches
from touchline.matches.store import MATCH_STORE, merge_corrections
from touchline.plans.corrections import refresh_corrections
from touchline.raw.catalog import (
    read_catalog_tables,
    filter_date_range,
    register_raw_tables,
)
from touchline.raw.compaction import compact_raw_tables
from touchline.raw.convert import convert_files
from touchline.raw.formats import FORMATS, MATCH_FILES
from touchline.serving.documents import MATCH_DOCUMENTS, sync_match_documents
from touchline.sources.filesystem import Location
from touchline.sources.table import Table
from touchline.streaming import arrivals
from touchline.streaming.files import convert_arriving_files
from touchline.streaming.runner import TriggerConfig
from touchline.weather.processed import MATCH_WEATHER, transform_weather

DAYS = [KICKOFF.date() + timedelta(days=days) for days in range(6)]
LATER = {"last_updated": "2025-04-12T09:00:00Z"}


def list_data_files(inputs, table: str) -> set:
    return set((inputs.warehouse / table).rglob("*.parquet"))


def get_partition_dates(files: set) -> list[str]:
    return sorted({path.parent.name.split("=")[1] for path in files})


def assert_matches_full_rebuild(workspace) -> None:
    outputs = {MATCHES: transform_matches, MATCH_WEATHER: transform_weather}
    for spec, rebuild in (outputs | {MATCH_DOCUMENTS: sync_match_documents}).items():
        incremental_rows = rows_of(workspace.read(spec).drop("synced_at"))
        rebuild(workspace)
        assert_same_rows(
            incremental_rows, rows_of(workspace.read(spec).drop("synced_at"))
        )


@pytest.fixture
def corrected(inputs):
    """Build outputs from five matches, then add feed records that update, reschedule and insert."""
    stored = [
        match(1),
        match(2),
        match(3, days=1),
        match(4, days=4),
        match(5, utc_date="TBD"),
    ]
    inputs.add("match_docs", *stored)
    inputs.add("weather_docs", *({"match_id": key, **weather()} for key in (1, 2, 3)))
    refresh_corrections(inputs.workspace)
    changes = [
        match(2, days=2, **LATER),
        match(3, goals=(0, 7), **LATER),
        match(6, days=2),
    ]
    changes += [match(5, utc_date="TBD", goals=(4, 4), **LATER), match(4, days=5)]
    inputs.add(
        "match_feed",
        *(delivery(fetch_id, record) for fetch_id, record in enumerate(changes)),
    )
    return replace(inputs.workspace, now=inputs.workspace.now + timedelta(days=1))


def test_corrections_rewrite_only_affected_partitions(inputs, corrected):
    files_before = list_data_files(inputs, "processed/matches")

    result = refresh_corrections(corrected)

    assert result.counts == {"inserted": 1, "updated": 3, "dates": 4, "synced": 4}
    assert collect_sorted_tuples(result.rows) == [
        (None, True, 0, 1, 0, 1, 0, 8),
        (DAYS[0], True, 0, 1, 1, 2, 2, 10),
        (DAYS[1], True, 0, 0, 1, 0, 0, 0),
        (DAYS[2], True, 1, 1, 0, 2, 0, 6),
        (DAYS[4], False, 0, 0, 0, 1, 0, 3),
    ]
    assert get_partition_dates(
        files_before & list_data_files(inputs, "processed/matches")
    ) == [str(DAYS[4])]
    assert not (inputs.warehouse / f"processed/matches/match_date={DAYS[1]}").exists()
    sync_times = collect_sorted_tuples(
        corrected.read(MATCH_DOCUMENTS), "match_id", "synced_at"
    )
    assert [synced_at.day for _, synced_at in sync_times] == [13, 14, 14, 13, 14, 14]

    commits = inputs.commits()
    assert refresh_corrections(corrected).counts == {"inserted": 0, "updated": 0}
    assert inputs.commits() == commits
    assert_matches_full_rebuild(corrected)


def test_corrections_recover_from_interruption_after_each_write(
    inputs, corrected, monkeypatch
):
    original_write = Table._write
    for max_writes in (1, 1, 3):
        write_counter = count()

        def write_or_fail(table, *args):
            if next(write_counter) == max_writes:
                raise InterruptedError("stopped")
            return original_write(table, *args)

        if max_writes == 3:
            rescheduled = match(3, days=3, last_updated="2025-04-13T09:00:00Z")
            inputs.add("match_feed", delivery(9, rescheduled))
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "_write", write_or_fail)
            refresh_corrections(corrected)
    assert refresh_corrections(corrected).counts["synced"] == 4
    assert_matches_full_rebuild(corrected)


def test_corrections_on_full_dataset_match_rebuild(dataset, inputs):
    workspace = replace(inputs.workspace, inputs=str(dataset.folder))
    old_dates = dict(
        collect_sorted_tuples(workspace.read(MATCH_STORE), "id", "match_date")
    )
    report = rows_of(refresh_corrections(workspace).rows)
    new_dates = dict(
        collect_sorted_tuples(workspace.read(MATCH_STORE), "id", "match_date")
    )
    expected = {
        "inserted": Counter(
            day for key, day in new_dates.items() if key not in old_dates
        ),
        "moved_out": Counter(
            day for key, day in old_dates.items() if new_dates[key] != day
        ),
        "match_rows": Counter(new_dates.values()),
    }
    for column, counts in expected.items():
        assert Counter({row["match_date"]: row[column] for row in report}) == counts
    assert_matches_full_rebuild(workspace)


def test_transform_rewrites_only_requested_partitions(inputs):
    inputs.add("match_docs", match(1), match(2, days=1))
    transform_matches(inputs.workspace)
    files_before = list_data_files(inputs, "processed/matches")
    inputs.add("match_docs", match(3), match(4, days=1), match(5, utc_date=None))
    result = transform_matches(inputs.workspace, [DAYS[0], None])
    assert collect_sorted_tuples(result.rows, "id") == [(1,), (2,), (3,), (5,)]
    assert get_partition_dates(
        files_before & list_data_files(inputs, "processed/matches")
    ) == [str(DAYS[1])]


def test_catalog_tables_append_only_new_records_and_apply_corrections(spark, inputs):
    inputs.add("match_docs", match(1), match(2, days=1), match(3, days=2))
    inputs.add(
        "raw_files",
        file("match_data/9.json", {"id": 9, "utcDate": match(9)["utc_date"]}),
    )
    convert_files(inputs.workspace, MATCH_FILES)
    register_raw_tables(inputs.workspace)
    files_before = list_data_files(inputs, "raw/matches")
    commits = inputs.commits()
    assert register_raw_tables(inputs.workspace).counts["matches"] == 4
    assert inputs.commits() == commits

    changes = [match(1, days=3, **LATER), match(2, days=3, **LATER), match(4, days=2)]
    inputs.add(
        "match_feed",
        *(delivery(fetch_id, record) for fetch_id, record in enumerate(changes)),
    )
    merge_corrections(inputs.workspace)
    register_raw_tables(inputs.workspace)

    expected = [(1, DAYS[3]), (2, DAYS[3]), (3, DAYS[2]), (4, DAYS[2]), (9, DAYS[0])]
    assert (
        collect_sorted_tuples(spark.table("raw_matches"), "id", "record_date")
        == expected
    )
    assert spark.sql("SHOW PARTITIONS raw_matches").count() == 3
    assert get_partition_dates(
        files_before & list_data_files(inputs, "raw/matches")
    ) == [str(DAYS[2])]
    for path in list_data_files(
        inputs, f"raw/matches/outcome=converted/record_date={DAYS[3]}"
    ):
        path.write_text("deliberately corrupted for the test")
    filtered_df = filter_date_range(spark.table("raw_matches"), DAYS[0], DAYS[2])
    assert collect_sorted_tuples(filtered_df, "id") == [(3,), (4,), (9,)]


def test_managed_table_is_never_replaced(spark, inputs):
    spark.range(3).write.saveAsTable("taken_matches")
    with pytest.raises(ValueError, match="taken"):
        register_raw_tables(inputs.workspace, prefix="taken_")
    assert spark.table("taken_matches").count() == 3


def test_each_record_type_is_partitioned_by_date(inputs):
    weather_doc = {
        "hourly": {"time": ["soon", "2025-04-07T00:00", None, "2025-04-06T23:00"]}
    }
    inputs.add("weather_docs", {"match_id": 1, **weather()}, {"match_id": 2})
    inputs.add("standings_docs", standings(2, entry(1), entry(2)))
    inputs.add("discussion_docs", {"match_id": "1", "match_date": "2025-04-31"})
    inputs.add("raw_files", file("weather_archive/3.json", weather_doc))
    inputs.add(
        "raw_files", file("discussion_data/2.json", [{"match_date": str(DAYS[3])}, {}])
    )
    for file_format in FORMATS:
        convert_files(inputs.workspace, file_format)
    register_raw_tables(inputs.workspace)
    result = compact_raw_tables(inputs.workspace)
    assert collect_sorted_tuples(
        result.rows, "table_name", "record_date", "file_count"
    ) == [
        *[
            ("discussions", None, 1),
            ("discussions", DAYS[3], 1),
            ("standings", DAYS[2], 1),
        ],
        *[("weather", None, 1), ("weather", DAYS[0], 1), ("weather", DAYS[1], 1)],
    ]


def test_compaction_targets_file_size_and_resumes_after_failure(inputs, monkeypatch):
    def make_record(key: int, days: int) -> dict:
        padding = "".join(sha256(f"{key} {n}".encode()).hexdigest() for n in range(8))
        return {
            "id": key,
            "utcDate": match(key, days=days)["utc_date"],
            "venue": padding,
        }

    workspace = inputs.workspace
    target_bytes = 200_000
    inputs.add("match_docs", match(-1, days=2))
    register_raw_tables(workspace)
    for batch in range(8):
        records = [make_record(1000 * batch + n, 0) for n in range(130)] + [
            make_record(7, 1)
        ] * 2
        inputs.add("raw_files", file(f"match_data/load{batch}.json", records))
        convert_files(workspace, MATCH_FILES)
    records = rows_of(read_catalog_tables(workspace)["matches"])
    files_before = list_data_files(inputs, "raw/matches")

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Location, "merge_into", None)
        compact_raw_tables(workspace, target_bytes)
    result = compact_raw_tables(workspace, target_bytes)

    file_counts = collect_sorted_tuples(result.rows, "record_date", "file_count")
    assert file_counts == [(DAYS[0], 3), (DAYS[1], 1), (DAYS[2], 1)]
    files_after = list_data_files(inputs, "raw/matches")
    assert result.counts["bytes_after"] == sum(
        path.stat().st_size for path in files_after
    )
    assert sum(2 * path.stat().st_size < target_bytes for path in files_after) == 2
    assert get_partition_dates(files_before & files_after) == [str(DAYS[2])]
    assert_same_rows(rows_of(read_catalog_tables(workspace)["matches"]), records)
    assert compact_raw_tables(workspace, target_bytes).counts["merged_dates"] == 0
    assert list_data_files(inputs, "raw/matches") == files_after


@pytest.fixture
def landing(inputs, tmp_path):
    folder = tmp_path / "landing" / "match_data"
    folder.mkdir(parents=True)
    return folder, replace(inputs.workspace, landing=str(folder.parent))


def test_log_arrivals_skips_unchanged_folders_and_files(landing):
    folder, workspace = landing

    def poll() -> tuple:
        return tuple(arrivals.log_arrivals(workspace, ["match_data"]).values())

    for key in range(300_000, 303_000):
        (folder / f"{key}.json").touch()
    assert (poll(), poll()) == ((1, 3, 3000), (1, 0, 0))
    os.utime(folder, (0, KICKOFF.timestamp()))
    assert (poll(), poll()) == ((1, 0, 0), (0, 0, 0))

    (folder / "300500.json").rename(folder / "300abc.json")
    (folder / "303000.json").touch()
    os.utime(folder / "303000.json", (0, 0))
    assert (poll(), poll()) == ((1, 2, 2), (1, 0, 0))
    arrivals_df = workspace.read(arrivals.ARRIVALS).select("file_path")
    assert arrivals_df.count() == arrivals_df.distinct().count() == 3002


def test_micro_batch_does_not_list_folder_or_read_converted_table(landing, monkeypatch):
    (folder, workspace), calls = landing, []
    for key, text in enumerate(["{}", "", "[{}, {}]"]):
        (folder / f"{key}.json").write_text(text)

    def spy_on(owner, name: str) -> None:
        def wrapper(first_arg, *args):
            calls.append((name, getattr(first_arg, "path", "").rpartition("/live/")[2]))
            return original(first_arg, *args)

        original = getattr(owner, name)
        monkeypatch.setattr(owner, name, wrapper)

    for target in ((arrivals, "list_files"), (Table, "append"), (Table, "read")):
        spy_on(*target)
    result = convert_arriving_files(workspace, TriggerConfig(files_per_batch=1))
    assert collect_sorted_tuples(result.rows) == [("match_data", 2, 1, 3)]
    operations = ("append", "raw/matches"), ("list_files", ""), ("read", "raw/matches")
    # One micro-batch for the initial empty log, plus one per file.
    assert list(map(calls.count, operations)) == [4, 1, 1]


def test_running_stream_detects_empty_file(spark, inputs, landing):
    folder, workspace = landing
    (folder / "1.json").write_text(json.dumps({"id": 1}))

    def wait_for(outcome: str) -> None:
        deadline = time.monotonic() + 180
        while not list_data_files(inputs, f"live/raw/matches/outcome={outcome}"):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            convert_arriving_files, workspace, TriggerConfig(interval="1 second")
        )
        try:
            wait_for("converted")
            (folder / "2.json").touch()
            wait_for("failed")
        finally:
            for query in spark.streams.active:
                query.stop()
