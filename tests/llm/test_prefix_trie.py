"""All chat turns in this module are synthetic test data."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import split

from tests.llm.corpora import write_table
from tests.llm.tries import group_conversation_turns, build_reference_trie
from tests.support.datasets import collect_sorted_tuples
from touchline.llm import queries
from touchline.llm.corpus import read_table
from touchline.llm.prefix_trie import build_prefix_trie, with_end_digests

LONG = "a very long answer " * 200_000

EDGE_CASE_TURNS = [
    (None, 0, "user", "no conversation"),
    *[(900, 0, "user", "said twice")] * 2,
    (901, None, None, None),
    (901, -5, "user", "said twice"),
    (902, 7, "", ""),
    *(
        (903, 1, role, text)
        for role in ("user", "assistant")
        for text in ("ü", "b", "a")
    ),
    (904, 0, "assistant", "a"),
    (904, 1, "assistant", "b"),
    (905, 0, "assistanta", ""),
    *(
        (conv_id, 0, "user", LONG + suffix)
        for conv_id, suffix in ((906, "."), (907, "."), (908, "!"))
    ),
    *(
        (conv_id, turn, "user", "and on")
        for conv_id in (-(2**63), 2**63 - 1)
        for turn in range(1500)
    ),
]


@pytest.fixture
def turns(spark, tmp_path):
    def create_turns_df(rows: list[tuple]):
        conflicting_columns = dict.fromkeys(
            ["shard", "tokens", "content", "slot", "depth"], pa.string()
        )
        int_columns = dict.fromkeys(["conv_id", "turn"], pa.int64())
        string_columns = ["role", "text"]
        column_types = (
            int_columns
            | dict.fromkeys(string_columns, pa.string())
            | conflicting_columns
        )
        write_table(
            tmp_path,
            "conversations",
            [(*row, *conflicting_columns) for row in rows],
            **column_types,
        )
        return read_table(spark, tmp_path, "conversations")

    return create_turns_df


def generate_branching_conversations(count: int) -> list[tuple]:
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            2 * turn,
            ("user", "assistant")[turn % 2],
            rng.choice(["hi", "hi", "héllo", "?"]),
        )
        for conv_id in range(-20, count)
        for turn in range(rng.randrange(1, 7))
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("shard_bits", [0, 4, 20])
def test_trie_matches_reference_regardless_of_sharding(turns, shard_bits):
    rows = generate_branching_conversations(300) + EDGE_CASE_TURNS
    result_df = with_end_digests(build_prefix_trie(turns(rows), shard_bits=shard_bits))
    assert collect_sorted_tuples(result_df) == build_reference_trie(
        group_conversation_turns(rows)
    )


def test_builds_trie_with_word_counts_and_empty_conversation(spark, turns):
    rows = [(conv_id, 0, "system", "be brief") for conv_id in (1, 2, 3)]
    rows += [
        (2, 1, "user", "why is it so"),
        (3, 1, "user", "why is it so"),
        (3, 2, "user", "well"),
    ]
    conv_ids_df = spark.range(4).toDF("conv_id")
    trie = build_prefix_trie(
        turns(rows), conv_ids_df, F.size(split("text", " ")), shard_bits=1
    )
    assert collect_sorted_tuples(trie.nodes) == [
        (0, 0, None, 4, 1, 1, 8),
        (1, 1, 0, 3, 1, 1, 8),
        (2, 2, 1, 2, 1, 1, 4),
        (3, 3, 2, 1, 0, 1, 0),
    ]
    assert collect_sorted_tuples(trie.end_lists, "depth", "members") == [
        (n, [n]) for n in range(4)
    ]


def test_member_lists_stay_bounded_for_heavily_duplicated_conversation(turns):
    rows = [
        (conv_id, turn, "user", "the same")
        for conv_id in range(3000)
        for turn in range(2)
    ]
    trie = build_prefix_trie(turns(rows), shard_bits=7)
    assert (
        max(
            size
            for size, in collect_sorted_tuples(trie.end_lists.select(F.size("members")))
        )
        == 128
    )
    assert collect_sorted_tuples(with_end_digests(trie)) == build_reference_trie(
        group_conversation_turns(rows)
    )


def test_empty_table_has_no_root_node(spark, turns, tmp_path):
    turns([])
    assert queries.conversation_prefixes(spark, tmp_path).isEmpty()
