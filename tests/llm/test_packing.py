import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    make_numbered_rows,
    generate_words,
)
from tests.support.datasets import collect_sorted_tuples
from touchline.llm import packing, queries
from touchline.llm.token_ids import WordwiseEncoder, read_tokenizer

FRAGMENTS = [
    *" \n\t\r.,!'é  　\x85\x1c7🙂’",
    " ",
    "a",
    "It",
    "s",
    "ll",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(
    max_size=20
)
LENGTHS = st.lists(st.integers(1, 50), max_size=40)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{packing.DEFAULT_TOKENIZER}"
    )


@pytest.fixture(scope="module")
def encoder(tokenizer) -> WordwiseEncoder:
    return WordwiseEncoder(tokenizer.to_str())


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(st.none() | TEXTS, max_size=5))
def test_wordwise_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        [len(tokens) for tokens in expected],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_differencing_matches_known_results():
    assert sorted(
        total for total, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        total for total, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]
    assert len(packing.pack_windows([8, 7, 6, 5, 4], capacity=15)) == 3


@given(LENGTHS)
def test_windows_contain_each_item_once_and_respect_capacity(lengths):
    windows = packing.pack_windows(lengths, capacity=50)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(lengths))
    )
    assert all(
        total == sum(lengths[item] for item in items) <= 50 for total, items in windows
    )


def test_chunks_reconstruct_documents_and_fill_sequences(
    spark, documents, tmp_path, tokenizer
):
    boundary_texts = (" a" * count for count in (2046, 2047, 2048, 4095))
    rows = (
        make_numbered_rows(
            *boundary_texts, *(generate_words(i, i * 7 % 600) for i in range(500))
        )
        + EDGE_CASE_ROWS
    )
    documents(rows, files=1)
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in deduplicate_by_id(rows).items()
    }
    token_counts = defaultdict(int)
    sequences = defaultdict(list)
    for doc_id, start, length, checksum, total, *placement in collect_sorted_tuples(
        queries.sequence_packing(spark, tmp_path)
    ):
        assert (start, total) == (
            token_counts[doc_id],
            len(token_ids[doc_id]),
        ) and length > 0
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        token_counts[doc_id] += length
        sequences[placement[0]] += range(placement[1], placement[1] + length)
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert all(
        sorted(positions) == list(range(len(positions[:2048])))
        for positions in sequences.values()
    )
    assert sum(token_counts.values()) > 0.98 * 2048 * len(sequences)


def test_sequences_are_padded_unless_length_is_power_of_two(documents):
    config = packing.PackingConfig(capacity=6, filler_share=0)
    docs = documents(make_numbered_rows(" a a a", " a a", " a"), files=1)
    chunks = packing.pack_documents(docs, packing=config)
    sequences = packing.assemble_sequences(chunks, capacity=6, pad_id=9)
    actual = collect_sorted_tuples(sequences, "n_tokens", "offsets", "ids")
    assert [(*row, np.frombuffer(ids, "<u4").tolist()) for *row, ids in actual] == [
        (4, [0], [257, 257, 257, 1]),
        (5, [0, 3], [257, 257, 1, 257, 1, 9]),
    ]


def test_empty_input_returns_no_chunks(documents):
    assert packing.pack_documents(documents([])).isEmpty()


@pytest.mark.parametrize("count", [2, 3, 7])
def test_differencing_matches_naive_reference(count):
    lengths = np.random.default_rng(count).integers(1, 10**9, 60).tolist()
    partitions = [[0] * (count - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda sums: sums[-1] - sums[0]
        )
        partitions.append(sorted(a + b for a, b in zip(first, reversed(second))))
    assert (
        sorted(total for total, _ in packing.partition_by_differencing(lengths, count))
        == partitions[0]
    )


def test_equal_length_chunks_are_distributed_evenly_and_deterministically():
    windows = sorted(
        sorted(items) for _, items in packing.partition_by_differencing([5] * 6, 3)
    )
    assert windows == [[0, 5], [1, 4], [2, 3]]
