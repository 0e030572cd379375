from contextlib import suppress
from dataclasses import replace
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, sha2, when

from tests.support.datasets import collect_sorted_tuples
from touchline.leagues.queries import stadium_points
from touchline.session import scoped_settings
from touchline.sources.filesystem import Location
from touchline.sources.layout import KEY_RANGE
from touchline.sources.scratch import materialize, new_scratch_path
from touchline.sources.table import MicroBatch, Table

MONDAY = date(2025, 4, 7)
TUESDAY = date(2025, 4, 8)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "id int, day date, text string"
    )


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "a b" / "table"), key=["id"], partition_by=["day"]
    )


def test_read_raises_when_table_does_not_exist(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_first_write_persists_schema(table, rows):
    assert table.append(rows()) == 0
    assert table.read().dtypes == rows().dtypes


def test_direct_parquet_reads_return_no_duplicates(spark, table, rows):
    for _ in range(2):
        table.replace(rows((1, MONDAY, "a"), (2, None, "b"), (4, MONDAY, "d")))
    table.upsert(rows((1, TUESDAY, "moved")))
    table.insert_absent(rows((1, MONDAY, "ignored"), (3, MONDAY, "c")))
    expected = [
        (1, TUESDAY, "moved"),
        (2, None, "b"),
        (3, MONDAY, "c"),
        (4, MONDAY, "d"),
    ]
    assert collect_sorted_tuples(table.read()) == expected
    assert (
        collect_sorted_tuples(spark.read.parquet(table.path), "id", "day", "text")
        == expected
    )
    assert duckdb.sql(
        f"SELECT count(*) FROM '{table.path}/**/*.parquet'"
    ).fetchall() == [(4,)]


def test_upsert_rewrites_only_files_with_matching_keys(table, rows):
    table.replace(rows((1, MONDAY, "a"), (2, TUESDAY, "b"), (3, TUESDAY, "c")))
    files_before = set(table.read().inputFiles())
    updates_df = rows((2, TUESDAY, "new"))
    [matched_file] = table.lookup(updates_df).inputFiles()
    table.upsert(updates_df)
    assert (
        files_before - set(table.read().inputFiles()) == {matched_file}
        and f"day={TUESDAY}" in matched_file
    )
    assert collect_sorted_tuples(table.read(), "text") == [("a",), ("c",), ("new",)]


@pytest.mark.parametrize("write", [Table.replace, Table.upsert])
def test_write_is_atomic_when_interrupted_at_any_rename(
    spark, table, rows, monkeypatch, write
):
    table.replace(rows((1, MONDAY, "0"), (2, TUESDAY, "0")))
    original_rename = Location._rename
    expected_text = "0"
    for allowed_renames in count():
        rename_counter = count()

        def rename_or_fail(source, target):
            if next(rename_counter) == allowed_renames:
                raise InterruptedError("stopped")
            original_rename(source, target)

        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(Location, "_rename", rename_or_fail)
            write(table, table.read().withColumn("text", lit(f"try {allowed_renames}")))
            return
        if allowed_renames:
            expected_text = f"try {allowed_renames}"
        assert collect_sorted_tuples(table.read(), "id", "text") == [
            (1, expected_text),
            (2, expected_text),
        ]
        table.finish_change()
        parquet_df = spark.read.parquet(table.path)
        assert collect_sorted_tuples(parquet_df, "id", "text") == [
            (1, expected_text),
            (2, expected_text),
        ]


def test_replace_partitions_drops_empty_partitions(table, rows):
    table.replace(rows((1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, "c")))
    unchanged_files = table.read([table.partition(TUESDAY)]).inputFiles()
    table.replace_partitions(
        rows((4, None, "d")), [*map(table.partition, (MONDAY, None))]
    )
    assert collect_sorted_tuples(table.read()) == [(2, TUESDAY, "b"), (4, None, "d")]
    assert table.partitions() == [table.partition(TUESDAY), table.partition(None)]
    assert (
        table.read([table.partition(TUESDAY), table.partition(MONDAY)]).inputFiles()
        == unchanged_files
    )


def test_upsert_of_recent_keys_rewrites_single_key_range(spark, table):
    table = replace(table, partition_by=[KEY_RANGE])
    table.replace(spark.range(400_000).withColumn("text", lit("old")))
    files_before = set(table.read().inputFiles())
    updates_df = spark.range(399_900, 400_000)
    assert table.upsert(updates_df.withColumn("text", lit("new"))) == 100
    assert (
        len(files_before) > 30
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert collect_sorted_tuples(table.read().groupBy("text").count()) == [
        ("new", 100),
        ("old", 399_900),
    ]
    assert table.lookup(updates_df).count() == 100 and table.read().columns == [
        "id",
        "text",
    ]


def test_file_count_scales_with_partition_size(spark, table):
    table = replace(table, file_bytes=200_000)
    day_col = when(col("id") % 100 == 0, TUESDAY).otherwise(MONDAY).alias("day")
    payload_col = sha2(col("id").cast("string"), 256).alias("text")
    table.replace(
        spark.range(40_000, numPartitions=32).select("id", day_col, payload_col)
    )
    small_partition_files, large_partition_files = (
        table.read([table.partition(day)]).inputFiles() for day in (TUESDAY, MONDAY)
    )
    assert len(small_partition_files) == 1 and 6 <= len(large_partition_files) <= 16


def test_latest_does_not_read_older_partitions(table, rows):
    table.replace(
        rows((1, MONDAY, "a"), (2, TUESDAY, "b"), (3, None, "c"), (4, date.min, "d"))
    )
    for partition_value in (date.min, None):
        for path in Path(table.path, table.partition(partition_value)).iterdir():
            path.write_text("deliberately corrupted for the test")
    assert collect_sorted_tuples(table.latest(2), "text") == [("a",), ("b",)]
    assert table.latest(0).isEmpty()


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(rows())


def test_partitioned_upsert_rejects_unpartitioned_table(table, rows):
    replace(table, partition_by=()).replace(rows((1, MONDAY, "a")))
    with pytest.raises(FileExistsError):
        table.upsert(rows((1, MONDAY, "b")))


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((1, MONDAY, "a")))
    failing_col = when(col("id") == 3, raise_error("stopped")).otherwise(col("text"))
    with pytest.raises(PySparkException):
        table.replace(
            rows((2, MONDAY, "b"), (3, MONDAY, "c")).withColumn("text", failing_col)
        )
    assert collect_sorted_tuples(table.read()) == [(1, MONDAY, "a")]


def test_micro_batch_append_is_idempotent_and_rejects_other_streams(table, rows):
    written_counts = [
        table.append(rows((1, MONDAY, "a")), MicroBatch("first", batch_id))
        for batch_id in (0, 0, 1, 0)
    ]
    assert written_counts == [1, 0, 1, 0] and table.read().count() == 2
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.append(rows((2, MONDAY, "b")), MicroBatch("second", 0))


def test_initial_rows_are_read_in_place_until_upsert_materializes_them(table, rows):
    initial_rows = [(1, MONDAY, "a"), (2, MONDAY, "b")]
    table = replace(table, initial=lambda: rows(*initial_rows))
    table.append(rows((3, MONDAY, "c")))
    assert collect_sorted_tuples(table.read(), "text") == [("a",), ("b",), ("c",)]
    table.upsert(rows((1, MONDAY, "new")))
    initial_rows.clear()
    assert collect_sorted_tuples(table.read(), "text") == [("b",), ("c",), ("new",)]


def test_read_only_query_does_not_require_checkpoint_directory(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr("touchline.sources.scratch._shared_folder", None)
    assert stadium_points(spark, inputs.folder).isEmpty()


def test_materialize_writes_to_checkpoint_directory(spark):
    [path] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", applicationId="1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scoped_settings_are_restored_on_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.touchline.trial": "on"}
    with scoped_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]
