import hashlib
import os
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, deduplicate_by_id, make_numbered_rows
from tests.support.datasets import rows_of, collect_sorted_tuples
from touchline.llm import alignment, queries
from touchline.llm.token_ids import PieceEncoder, WordwiseEncoder, read_piece_model

A_PATH, B_PATH = (
    f"{os.environ['TOKENIZER_DIR']}/{n}" for n in alignment.DEFAULT_TOKENIZERS
)
TOKENIZER = Tokenizer.from_file(A_PATH)
PIECES = SentencePieceProcessor(model_file=B_PATH)
TOKENIZER.encode_special_tokens = True

# Synthetic texts covering every way the two tokenizers can disagree.
EDGE_CASE_TEXTS = [
    "Two  spaces,\ttabs\r\nand a trailing one ",
    "<s> and </s> and <unk> and <0x41> and <|endoftext|> are plain text",
    "a lower block ▁ reads as a space",
    "1234567890 3.14159 don't it's",
    " ",
    "\n\n\n",
    "日本語のテキスト🙂🙂 𝔘𝔫𝔦 ﬁ é é  ",
    "=" * 300 + " " * 70 + "ab" * 200,
]


def compute_reference_alignment(
    text: str | None,
) -> tuple[list[tuple[list, list]], list[tuple[int, int]]]:
    """Compute a text's token groups and links byte by byte, using the tokenizers directly."""
    if not text or "▁" in text:
        return [], []
    encoding = TOKENIZER.encode(" " + text, add_special_tokens=False)
    b_ids = PIECES.encode(text)
    a_ids = encoding.ids
    a_index_by_byte = [i for i, token in enumerate(encoding.tokens) for _ in token]
    b_pieces = (PIECES.id_to_piece(b_id).replace("▁", " ").encode() for b_id in b_ids)
    b_sizes = [
        1 if PIECES.is_byte(b_id) else len(piece)
        for b_id, piece in zip(b_ids, b_pieces)
    ]
    b_index_by_byte = [i for i, size in enumerate(b_sizes) for _ in range(size)]
    links = sorted(set(zip(a_index_by_byte, b_index_by_byte, strict=True)))
    groups = []
    for (prev_a, prev_b), (a, b) in pairwise([(-1, -1), *links]):
        if a != prev_a and b != prev_b:
            groups.append(([], []))
        groups[-1][0].extend([a_ids[a]] * (a != prev_a))
        groups[-1][1].extend([b_ids[b]] * (b != prev_b))
    return groups, [(a_ids[a], b_ids[b]) for a, b in links]


def expected_rows(texts: dict[int, str | None]) -> list[tuple]:
    aligned = {
        doc_id: compute_reference_alignment(text)
        for doc_id, text in sorted(texts.items())
    }
    pair_counts = Counter(pair for _, links in aligned.values() for pair in set(links))
    max_counts = {a: count for (a, _), count in reversed(pair_counts.most_common())}
    rows = []
    for doc_id, (groups, links) in aligned.items():
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        num_best_links = sum(pair_counts[pair] == max_counts[pair[0]] for pair in links)
        digest = hashlib.sha256(serialized.encode()).hexdigest() if groups else ""
        total = sum(map(pair_counts.get, links))
        rows.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                num_best_links,
                total,
                digest,
            )
        )
    return rows


@pytest.fixture(scope="module")
def encoders() -> tuple[WordwiseEncoder, PieceEncoder]:
    byte_level_encoder = WordwiseEncoder(TOKENIZER.to_str(), plain_text=True)
    return byte_level_encoder, PieceEncoder(read_piece_model(B_PATH))


FRAGMENTS = st.sampled_from(
    [*" \n\r\t.,'s1é▁ 日🙂", "  ", "the", "<s>", "<|endoftext|>"]
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), min_size=1).map("".join).filter(bool)
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    prefixed_texts = pa.array([" " + text for text in texts], pa.string())
    expected_by_encoder = (
        [TOKENIZER.encode(" " + text, add_special_tokens=False).ids for text in texts],
        [PIECES.encode(text) for text in texts],
    )
    for encoder, expected in zip(encoders, expected_by_encoder):
        ids, counts = encoder.encode(prefixed_texts)
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )


def test_terminal_tokens_resolves_long_overlap_chain():
    a_ends = np.array([*range(2, 2001, 2), 2003])
    b_ends = np.array([*range(1, 2000, 2), 2000, 2001, 2003])
    a_labels, b_labels = alignment.terminal_tokens(a_ends, b_ends)
    assert a_labels.tolist() == [999] * 1000 + [1000]
    assert b_labels.tolist() == [999] * 1001 + [1000] * 2


def test_alignment_query_matches_bytewise_reference(
    spark, documents, data_root, tmp_path
):
    corpus_texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    rows = (
        make_numbered_rows(*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:2], *corpus_texts)
        + EDGE_CASE_ROWS
    )
    documents(rows)
    actual = collect_sorted_tuples(queries.tokenizer_alignment(spark, tmp_path))
    assert actual == expected_rows(deduplicate_by_id(rows))


@pytest.mark.parametrize("common_pairs", [0, 7])
def test_link_scores_do_not_depend_on_broadcast_limit(documents, common_pairs):
    rows = make_numbered_rows(*EDGE_CASE_TEXTS, "the cat", "the catalogue", "the cat")
    aligned = alignment.align_documents(documents(rows))
    scores = alignment.score_links(
        aligned, alignment.count_links(aligned), common_pairs
    )
    assert collect_sorted_tuples(scores) == [
        (row[0], *row[4:7]) for row in expected_rows(dict(rows))
    ]


def test_groups_cover_text_contiguously_with_tokenizers_swapped(documents):
    docs = documents(make_numbered_rows(*EDGE_CASE_TEXTS, None))
    groups = rows_of(
        alignment.format_token_groups(alignment.align_documents(docs, B_PATH, A_PATH))
    )
    for doc_id, text in enumerate([*EDGE_CASE_TEXTS, None]):
        actual = sorted(
            (row for row in groups if row["doc_id"] == doc_id),
            key=lambda row: row["group"],
        )
        expected, _ = compute_reference_alignment(text)
        assert [(row["b_ids"], row["a_ids"]) for row in actual] == expected
        sizes = (
            sum(len(TOKENIZER.id_to_token(a_id)) for a_id in ids) for ids, _ in expected
        )
        offsets = list(accumulate(sizes, initial=0))
        assert [(row["start_byte"], row["end_byte"]) for row in actual] == list(
            pairwise(offsets)
        )


def test_multi_megabyte_text_is_fully_aligned(spark, documents, tmp_path):
    sentence = "Zwölf Boxkämpfer jagen 1234 quer über den Deich."
    repeats = 70_000
    documents(make_numbered_rows(" ".join([sentence] * repeats)))
    [(_, *actual, _)] = collect_sorted_tuples(
        queries.tokenizer_alignment(spark, tmp_path)
    )
    [(_, *per_sentence_counts, _)] = expected_rows({0: sentence})
    assert actual == [repeats * count for count in per_sentence_counts]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_tokens_returns_zero_counts(spark, documents, tmp_path, rows):
    documents(rows)
    actual = collect_sorted_tuples(queries.tokenizer_alignment(spark, tmp_path))
    assert actual == [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows]
