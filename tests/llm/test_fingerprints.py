from itertools import pairwise

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    grams,
    make_numbered_rows,
    generate_words,
)
from tests.support.datasets import collect_sorted_tuples
from touchline.llm.fingerprints import (
    aligned_matches,
    anchors,
    fingerprint_documents,
    fingerprint_similarity,
)


def test_anchors_are_windows_with_min_bigram_hash_at_either_end(spark, documents):
    texts = [generate_words(i, 13 + 3 * i, vocabulary=6) for i in range(30)]
    bigrams = spark.createDataFrame(
        sorted({pair for words in texts for pair in grams(words, 2)})
    )
    hash_by_bigram = {
        (a, b): value
        for a, b, value in collect_sorted_tuples(bigrams.select("*", xxhash64("*")))
    }
    anchor_hashes = set()
    for doc_id, fingerprint in collect_sorted_tuples(
        fingerprint_documents(documents(make_numbered_rows(*texts)))
    ):
        windows = grams(texts[doc_id], 8)
        bigram_hashes = [
            [hash_by_bigram[pair] for pair in grams(window, 2)] for window in windows
        ]
        expected = [
            start
            for start, hashes in enumerate(bigram_hashes)
            if min(hashes) in (hashes[0], hashes[-1])
        ]
        assert [anchor["position"] for anchor in fingerprint] == expected
        anchor_hashes |= {
            (windows[anchor["position"]], anchor["hash"]) for anchor in fingerprint
        }
    assert (
        len(anchor_hashes)
        == len({window for window, _ in anchor_hashes})
        == len({value for _, value in anchor_hashes})
    )


def test_edge_case_rows_are_fingerprinted_without_python_udfs(documents, capsys):
    fingerprints = fingerprint_documents(documents(EDGE_CASE_ROWS))
    actual = dict(collect_sorted_tuples(fingerprints))
    assert actual.keys() == deduplicate_by_id(EDGE_CASE_ROWS).keys()
    assert [doc_id for doc_id, fingerprint in actual.items() if not fingerprint] == [
        9001,
        9002,
        9003,
    ]
    assert (
        len(actual[9005]) == len(actual[9010]) == 1
        and actual[9009][-1]["position"] > 29_980
    )
    fingerprints.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def marks(fingerprint: list) -> set:
    adjacent_pairs = {
        (a.hash, b.hash, b.position - a.position) for a, b in pairwise(fingerprint)
    }
    return adjacent_pairs | {anchor.hash for anchor in fingerprint}


def test_similarity_reflects_text_overlap_and_order(spark):
    words = generate_words("text", 600)
    other_words = generate_words("other", 600)
    reordered = [
        word for start in range(580, -1, -20) for word in words[start : start + 20]
    ]
    variants = [
        words,
        ["shifted", *words],
        words[:300] + other_words[:300],
        reordered,
        other_words,
        [],
    ]
    pairs = [(" ".join(words), " ".join(variant)) for variant in variants] + [
        (None, "")
    ]
    anchor_cols = anchors(col("_1")), anchors(col("_2"))
    results = (
        spark.createDataFrame(pairs)
        .select(fingerprint_similarity(*anchor_cols), *anchor_cols)
        .collect()
    )
    for similarity, *fingerprints in results[:-1]:
        features, other_words = map(marks, fingerprints)
        assert similarity == len(features & other_words) / len(features | other_words)
    same, shifted, half, scrambled, unrelated, empty, both_empty = (
        row[0] for row in results
    )
    assert (same, unrelated, empty, both_empty) == (1, 0, 0, 1) and shifted > 0.98
    assert half == pytest.approx(1 / 3, abs=0.05) and 0.2 < scrambled < 0.6


def test_quoted_passage_is_aligned_with_source(documents):
    quoted = generate_words("quoted", 60)
    rows = make_numbered_rows(
        generate_words(0, 30) + quoted,
        generate_words(1, 5) + quoted + generate_words(2, 40),
        generate_words(3, 80),
    )
    matches = aligned_matches(fingerprint_documents(documents(rows)))
    [(doc_id, source_id, offset, count, first, last)] = collect_sorted_tuples(matches)
    assert (
        (doc_id, source_id, offset) == (1, 0, 25)
        and count > 8
        and 5 <= first < 11
        and 51 < last <= 57
    )


def test_empty_input_returns_no_fingerprints(documents):
    assert fingerprint_documents(documents([])).isEmpty()
