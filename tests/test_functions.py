import math
from datetime import date, datetime

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, explode, expr, lit

from tests.support import brute_force
from tests.support.datasets import rows_of
from touchline.functions import geo, numbers, similarity, text, times
from touchline.functions.subsequence import (
    letter_tallies,
    window_ratios,
    word_set_ratios,
)

TEXT_PAIRS = st.lists(st.tuples(*[st.text("ab é😀\0", max_size=12)] * 2), max_size=8)


@pytest.fixture
def assert_maps(spark):
    def check(function, cases: dict, data_type: str = "string"):
        input_values = array(*(lit(value).cast(data_type) for value in cases))
        input_df = spark.range(1).select(explode(input_values).alias("value"))
        actual = rows_of(input_df.select(function("value").alias("result")))
        assert [row["result"] for row in actual] == list(cases.values())

    return check


def test_parse_instant_requires_exact_format(assert_maps):
    invalid = [
        "TBD",
        "2024-03-09T15:30:00",
        "2024-02-30T15:30:00Z",
        " 2024-03-09T15:30:00Z",
    ]
    cases = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid),
    }
    assert_maps(times.parse_instant, cases)


def test_epoch_seconds_convert_to_utc_date_or_null_if_out_of_range(assert_maps):
    cases = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        253402300799: date.max,
        2**63 - 1: None,
    }
    assert_maps(
        lambda seconds: times.to_utc_date(times.from_epoch(seconds)), cases, "bigint"
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(assert_maps):
    cases = {0.014999999999999998: 0.02, -2.675: -2.68, 1.0049: 1.0}
    assert_maps(lambda column: expr(numbers.rounded_sql(column, 2)), cases, "double")


def test_numeric_helpers(assert_maps):
    assert_maps(numbers.finite, {1.5: 1.5, math.nan: None, -math.inf: None}, "double")
    assert_maps(
        numbers.parse_id, {"007": 7, "-7": None, "1" * 19: None, "٧": None, "": None}
    )
    assert_maps(
        numbers.plain_decimal, {9: "9.0", 9.25: "9.25", 1e8: "100000000.0"}, "double"
    )


def test_name_cleaning_is_idempotent(assert_maps):
    cases = {
        "1. FC Vélmor-Süd": "velmorsud",
        "Blau-Weiß A.S.  Aston AC": "blauwei aston",
        "ＦＣ Club ﬁve": "five",
        "FC": "",
        None: "",
    }
    assert_maps(text.clean_name, cases)
    assert_maps(lambda name: text.clean_name(text.clean_name(name)), cases)


def test_ascii_folding_and_accent_removal(assert_maps):
    assert_maps(text.to_ascii, {"Süd… Łódź ⚽\n": "Sud... odz \n", None: None})
    assert_maps(text.without_accents, {"Süd Łódź": "Sud Łodz"})


def test_point_parsing_and_distance(assert_maps):
    null_point = {"lat": None, "lon": None}
    cases = {
        " +53.4 , -2\n": {"lat": 53.4, "lon": -2.0},
        **dict.fromkeys(
            ["53.4", "1,2,3", "1e3,2", ".5,2", "North Road, Tarnwick", None], null_point
        ),
    }
    assert_maps(geo.parse_point, cases)
    origin = geo.parse_point(lit("0,0"))
    distance_cases = {"0,180": pytest.approx(math.pi * 6371), "0,0": 0.0}
    assert_maps(
        lambda point: geo.distance_km(origin, geo.parse_point(point)), distance_cases
    )


def test_word_set_ratio_ignores_order_and_extra_words(assert_maps):
    cases = {
        "rovers beat tarnwick": 100.0,
        "tarnwick": 100.0,
        "rovers x": 600 / 7,
        " ": 0.0,
    }
    name_words = text.sorted_words(lit("tarnwick rovers"))
    assert_maps(
        lambda title: similarity.word_set_ratio(name_words, text.sorted_words(title)),
        cases,
    )


def assert_kernels_agree(pairs):
    left, right = (
        pd.Series([pair[side] for pair in pairs], dtype=object) for side in (0, 1)
    )
    assert list(window_ratios(left, right)) == [
        brute_force.partial_ratio(*pair) for pair in pairs
    ]
    words = (
        side.map(lambda value: " ".join(sorted(set(value.split()))))
        for side in (left, right)
    )
    assert list(word_set_ratios(*words)) == [
        brute_force.word_set_ratio(*pair) for pair in pairs
    ]
    for (left_text, right_text), missing_mask in zip(
        pairs, letter_tallies(left) & ~letter_tallies(right)
    ):
        lcs_upper_bound = len(left_text) - (missing_mask % 2**64).bit_count()
        assert brute_force.similarity_ratio(
            left_text, right_text
        ) <= 200 * lcs_upper_bound / (len(left_text + right_text) or 1)


@settings(deadline=None, database=None)
@given(TEXT_PAIRS)
def test_bit_vector_ratios_match_dynamic_programming(pairs):
    assert_kernels_agree(pairs)


@pytest.mark.parametrize("width", [31, 32, 33, 63, 64, 65, 130])
def test_ratios_at_machine_word_boundaries(width):
    pattern = ("abcab" * 30)[:width]
    other = "bca cb" * 25
    assert_kernels_agree([(pattern, other), (other, pattern), (pattern, pattern)])


def test_window_ratios_do_not_truncate_long_text():
    bodies = pd.Series(["x" * 200_000 + "crown divison", "crown"])
    assert list(window_ratios(pd.Series(["crown division"] * 2), bodies)) == [
        2600 / 27,
        100.0,
    ]
