"""Check that shuffles of wide rows are minimized. Threads and comments are synthetic."""

import re

from tests.support import brute_force
from tests.support.datasets import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.samples import match, thread
from touchline.discussions.threads import get_latest_threads
from touchline.linking import search
from touchline.linking.profiles import build_fixture_buckets
from touchline.matches.processed import read_matches


def get_shuffled_columns(df, capsys) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the physical plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_word_count_does_not_shuffle_fixture_buckets(inputs, capsys):
    shuffled_columns = get_shuffled_columns(
        build_fixture_buckets(read_matches(inputs.workspace)), capsys
    )
    assert shuffled_columns and not set().union(*shuffled_columns) & {
        "shelf",
        "teams",
        "fixtures",
    }


def test_fixture_bucket_without_long_words_is_retained(inputs):
    overrides = {"home_team": {"name": "AB"}, "away_team": None, "competition": None}
    inputs.add("match_docs", match(1, **overrides))
    buckets_df = build_fixture_buckets(read_matches(inputs.workspace))
    assert collect_sorted_tuples(buckets_df, "competition", "rare_words") == [("", [])]


def test_competing_candidates_are_scored_without_rescanning_thread_profiles(
    inputs, monkeypatch
):
    monkeypatch.setattr(search, "AISLE_SHELVES", 1)
    teams = {"home_team": {"name": "Abc"}, "away_team": {"name": "Def"}}
    match_docs = (match(n, competition={"name": f"C {n}"}, **teams) for n in range(6))
    inputs.add("match_docs", *match_docs)
    posts = (
        thread("t", "abc vs def"),
        thread("bare", "abc v def", body=None),
        thread("none", None),
    )
    inputs.add("forum_threads", *posts, posts[0] | {"fetch_id": 2})
    threads_df = get_latest_threads(inputs.workspace.input("forum_threads"))
    result = search.search_candidates(threads_df, read_matches(inputs.workspace))
    assert not set(result.scored.inputFiles()) & set(result.profiles.inputFiles())
    assert result.screened.filter("thread_id = 't' AND size(rivals) > 0").count() > 1
    assert_same_rows(rows_of(result.links()), brute_force.best_matches(inputs))
