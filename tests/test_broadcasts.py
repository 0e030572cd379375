"""Tables that scale with thread and match counts must not be broadcast through the driver."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support.samples import comment, match, thread
from touchline.queries import QUERIES

UNBOUNDED_KEYS = set(
    "thread_id match_id label_match_id word seen gram variant part".split()
)


@pytest.fixture
def broadcast_keys(inputs, monkeypatch, capsys):
    """Return a function that extracts broadcast join keys from a query's write and result plans."""
    inputs.add("match_docs", match(1))
    inputs.add("forum_threads", thread("t", is_labelled=True, label_match_id=1))
    inputs.add("forum_comments", comment("c", "t", 1))
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain()
        original_write(writer, *args, **options)

    def get_broadcast_keys(name: str) -> set[str]:
        QUERIES[name](inputs.spark, str(inputs.folder)).explain()
        plans = capsys.readouterr().out
        assert plans.count("== Physical Plan ==") > 1
        # Skip anti joins: an upsert broadcasts only keys, and only when the batch of records is small.
        joins = re.findall(r"BroadcastHashJoin (?!.*LeftAnti).*?\]", plans)
        return set(re.findall(r"(\w+)#", " ".join(joins)))

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return get_broadcast_keys


@pytest.mark.parametrize(
    "name",
    [
        "thread_match_best",
        "comment_phase_activity",
        "thread_match_fast",
        "thread_match_accuracy",
        "thread_link_backfill",
    ],
)
def test_unbounded_tables_are_not_broadcast_even_when_small(broadcast_keys, name):
    assert broadcast_keys(name) & UNBOUNDED_KEYS == set()


@pytest.mark.parametrize("name", ["thread_match_fast", "thread_match_aliases"])
def test_search_broadcasts_only_tables_with_one_row_per_date(broadcast_keys, name):
    assert broadcast_keys(name) == {"day", "aisles"}
