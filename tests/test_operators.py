import random
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit

from tests.support.datasets import rows_of, collect_sorted_tuples
from touchline.operators.counting import count_rows_by_date, compute_running_totals
from touchline.operators.graph import connected_components
from touchline.operators.joins import asof_join, lookup_first_match
from touchline.operators.keyed import get_latest_per_key, rank_descending
from touchline.operators.sequences import collapse_runs, assign_range_slices
from touchline.operators.validation import (
    BatchValidationResult,
    check,
    summarize_batches,
)


def day(number: int | None) -> date | None:
    return None if number is None else date(2025, 1, 1) + timedelta(days=number)


def test_latest_per_key_treats_nulls_as_oldest(spark):
    rows = [("a", None, "x"), ("a", 1, None), ("b", None, "y"), (None, 2, "z")]
    df = spark.createDataFrame(rows, "key string, version int, value string")
    assert collect_sorted_tuples(get_latest_per_key(df, ["key"], ["version"])) == [
        rows[3],
        rows[1],
        rows[2],
    ]


def test_tied_scores_share_a_rank_and_leave_a_gap(spark):
    df = spark.createDataFrame(
        [("a", 5), ("a", 5), ("a", 2), ("b", 1)], "key string, score int"
    )
    ranked_df = rank_descending(df, ["key"], ["score"], "place")
    assert collect_sorted_tuples(ranked_df) == [
        ("a", 2, 3),
        ("a", 5, 1),
        ("a", 5, 1),
        ("b", 1, 1),
    ]


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_rows():
        keys = [1, 1, 1, 2, 3, None]
        days = [*range(8), None]
        return [
            (rng.choice(keys), day(rng.choice(days)), row_id) for row_id in range(60)
        ]

    def find_asof_match(key, as_of):
        candidates = [
            row for row in right if key and as_of and row[1] and row[0] == key
        ]
        ranked = sorted(
            (as_of - dt, right_id) for _, dt, right_id in candidates if dt < as_of
        )
        return ranked[0][1] if ranked else None

    left, right = generate_rows(), generate_rows()
    joined_df = asof_join(
        spark.createDataFrame(left, "key int, asked date, question int"),
        spark.createDataFrame(right, "key int, seen date, number int"),
        ["key"],
        "asked",
        "seen",
        ["number"],
    )
    expected = [(left_id, find_asof_match(key, as_of)) for key, as_of, left_id in left]
    assert collect_sorted_tuples(joined_df, "question", "number") == expected


def test_lookup_first_match_distinguishes_null_value_from_no_match(spark):
    rows = [(1, ["x", "b", "a"]), (2, ["x"]), (3, None)]
    df = spark.createDataFrame(rows, "id int, tries array<string>")
    lookup_df = spark.createDataFrame(
        [("a", "here"), ("b", None)], "text string, place string"
    )
    result_df = lookup_first_match(df, "id", col("tries"), lookup_df, "text")
    assert collect_sorted_tuples(result_df) == [
        (1, 2, None),
        (2, None, None),
        (3, None, None),
    ]


def test_slices_split_a_hot_key_evenly(spark):
    df = spark.range(900).select(lit("hot").alias("key"), "id")
    sizes = collect_sorted_tuples(
        assign_range_slices(df, ["key"], ["id"], 6).groupBy("slice").count(), "count"
    )
    assert len(sizes) == 6 and max(sizes) < (300,)


@pytest.mark.parametrize("slices", [1, 40])
def test_collapse_runs_is_independent_of_slice_count(spark, slices):
    rng = random.Random(2)
    states = [rng.choice(["a", "b", None]) for _ in range(30)] + ["b"] * 30 + ["a"]
    rows = [(key, time, state) for key in "xy" for time, state in enumerate(states)]
    runs = [
        (state, list(run))
        for state, run in groupby(range(len(states)), states.__getitem__)
    ]
    ends = [times[0] for _, times in runs[1:]] + [None]
    expected = [
        (key, run_number, state, times[0], end, len(times))
        for key in "xy"
        for run_number, ((state, times), end) in enumerate(zip(runs, ends), 1)
    ]
    df = spark.createDataFrame(rows, "key string, time int, status string")
    assert (
        collect_sorted_tuples(collapse_runs(df, ["key"], ["time"], ["status"], slices))
        == expected
    )


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(4).sample(range(100, 200), 100)
    edges = [*zip(chain, chain[1:]), (7, 7), (9, 8), (8, 9)]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert collect_sorted_tuples(result_df) == [
        (9, 8),
        *((node, 100) for node in range(101, 200)),
    ]


def test_daily_counts_have_one_row_per_date_and_running_totals_fill_gaps(spark):
    def make_dates_df(*offsets):
        return spark.createDataFrame([(day(offset),) for offset in offsets], "day date")

    daily_df = count_rows_by_date(
        {
            "a": make_dates_df(2, 2, 9),
            "b": make_dates_df(0, 4, None),
            "c": make_dates_df(4),
        },
        "day",
    )
    assert (day(4), 0, 1, 1) in collect_sorted_tuples(daily_df)
    assert collect_sorted_tuples(
        compute_running_totals(daily_df, "day", day(1), day(5), opener="a")
    ) == [
        (day(2), 2, 0, 0),
        (day(3), 2, 0, 0),
        (day(4), 2, 1, 1),
        (day(5), 2, 1, 1),
    ]


@pytest.mark.parametrize(
    "total, invalid, aborted", [(0, 0, False), (8, 2, False), (7, 2, True)]
)
def test_batch_aborts_only_above_25_percent_invalid(total, invalid, aborted):
    assert BatchValidationResult(total, invalid).aborted is aborted


def test_batch_summary_lists_five_errors_and_counts_the_rest(spark):
    df = spark.range(10).withColumn("batch", lit("b"))
    rules = {"small": "id < 7", "odd": "id = 1", "unknown": "NULL > 0"}
    [summary] = rows_of(summarize_batches(check(df, rules), "batch", "id", ["id"]))
    assert (summary["sample_ids"], summary["more_errors"]) == ([0, 1, 2, 3, 4], 2)
    lines = summary["summary"].splitlines()
    assert lines[0] == "Load stopped: 10 records, 3 valid, 7 invalid (70.0%)"
    assert (lines[2], lines[-1]) == ("- 1: odd, small", "... and 2 more")
