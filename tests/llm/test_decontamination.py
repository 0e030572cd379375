from hashlib import sha256

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    deduplicate_by_id,
    grams,
    make_numbered_rows,
    generate_words,
    write_benchmark,
)
from tests.support.datasets import collect_sorted_tuples
from touchline.llm import queries, window_join
from touchline.llm.corpus import read_table
from touchline.llm.decontamination import benchmark_overlap
from touchline.session import scoped_settings

ITEMS = [
    *make_numbered_rows(
        *(generate_words(("item", i), 4 + i, vocabulary=2) for i in range(14))
    ),
    (20, "ONE!"),
    (21, "version, of"),
    (21, "possible id"),
    (22, "spam " * 12),
    (23, "spam " * 10),
    (24, None),
    (25, "?!"),
    (None, "123 456"),
]
ROWS = (
    make_numbered_rows(*(generate_words(i, i % 40, vocabulary=2) for i in range(150)))
    + EDGE_CASE_ROWS
)


def expected_overlap(width: int = 10) -> list[tuple]:
    item_words = [(item_id, alphanumeric_words(text)) for item_id, text in ITEMS]
    item_ngrams = [
        (item_id, set(grams(words, min(width, len(words)))))
        for item_id, words in item_words
        if words
    ]
    rows = []
    for doc_id, text in sorted(deduplicate_by_id(ROWS).items()):
        words, hits, matched_ids = alphanumeric_words(text), set(), set()
        for item_id, ngrams in item_ngrams:
            for start, ngram in enumerate(grams(words, len(next(iter(ngrams))))):
                if ngram in ngrams:
                    hits.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        rows.append(
            (doc_id, len(words), sorted(hits), sorted(map(str, matched_ids - {None})))
        )
    return rows


def test_decontamination_query_matches_brute_force(spark, documents, tmp_path):
    documents(ROWS)
    write_benchmark(tmp_path, ITEMS * 2)
    assert collect_sorted_tuples(
        queries.benchmark_decontamination(spark, tmp_path)
    ) == [
        (
            doc_id,
            num_words,
            len(hits),
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for doc_id, num_words, hits, ids in expected_overlap()
    ]


@pytest.mark.parametrize(
    ("width", "bitmap_words"), [(10, window_join.BITMAP_WORDS), (5, 1)]
)
def test_overlap_is_unchanged_when_benchmark_exceeds_broadcast_limit(
    spark, documents, tmp_path, monkeypatch, width, bitmap_words
):
    monkeypatch.setattr(window_join, "BITMAP_WORDS", bitmap_words)
    write_benchmark(tmp_path, ITEMS * 2)
    benchmark = read_table(spark, tmp_path, "benchmark")
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        overlap = benchmark_overlap(
            documents(ROWS), benchmark, width, broadcast_bytes=250
        )
        assert collect_sorted_tuples(overlap) == expected_overlap(width)


@pytest.mark.parametrize(
    ("rows", "items"), [([], ITEMS), ([(1, "one two three")], [(1, "?!")])]
)
def test_shuffle_join_handles_either_side_having_no_words(
    spark, documents, tmp_path, rows, items
):
    write_benchmark(tmp_path, items)
    benchmark = read_table(spark, tmp_path, "benchmark")
    overlap = benchmark_overlap(documents(rows), benchmark, broadcast_bytes=0)
    assert collect_sorted_tuples(overlap) == [(1, 3, [], [])] * len(rows)


@pytest.mark.parametrize(("rows", "items"), [([], ITEMS), ([(1, "one two three")], [])])
def test_handles_empty_documents_or_benchmark_table(
    spark, documents, tmp_path, rows, items
):
    documents(rows)
    write_benchmark(tmp_path, items)
    result = queries.benchmark_decontamination(spark, tmp_path)
    assert collect_sorted_tuples(result, "n_words", "contaminated") == [
        (3, False)
    ] * len(rows)
