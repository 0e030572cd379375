import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    apply_random_edits,
    grams,
    non_space_words,
    make_numbered_rows,
    generate_words,
)
from tests.support.datasets import collect_sorted_tuples
from touchline.llm.spans import remove_spans
from touchline.llm.suffixes import remove_repeated_spans, find_repeated_spans


def generate_overlapping_texts(length: int) -> list:
    """Generate documents from overlapping spans of one source, many about `length` words long."""
    rng = random.Random(length)
    source = generate_words("source", 8 * length)
    texts = [generate_words(i, 6 * length, vocabulary=2) for i in range(5)]
    for i in range(60):
        start = rng.randrange(len(source))
        span = source[start : start + rng.randint(length - 3, 2 * length)]
        padding = generate_words(("own", i), rng.randint(0, 9))
        texts.append(padding + apply_random_edits(span, i, i % 2) + padding)
    return make_numbered_rows(*texts) + EDGE_CASE_ROWS


@pytest.mark.parametrize(("length", "part_suffixes"), [(50, 20_000), (50, 2), (9, 5)])
def test_repeated_spans_match_brute_force(documents, length, part_suffixes):
    occurrences_by_ngram = defaultdict(list)
    for doc_id, text in sorted(
        deduplicate_by_id(generate_overlapping_texts(length)).items()
    ):
        for start, ngram in enumerate(grams(non_space_words(text), length)):
            occurrences_by_ngram[ngram].append((doc_id, start))
    expected = {
        (doc_id, i == 0, pos)
        for occurrences in occurrences_by_ngram.values()
        if len(occurrences) > 1
        for i, (doc_id, start) in enumerate(occurrences)
        for pos in range(start, start + length)
    }
    spans_df = find_repeated_spans(
        documents(generate_overlapping_texts(length)), length, part_suffixes
    )
    spans = collect_sorted_tuples(
        spans_df, "doc_id", "is_first", "start_word", "end_word"
    )
    covered = [
        (doc_id, is_first, pos)
        for doc_id, is_first, start, end in spans
        for pos in range(start, end)
    ]
    assert covered == sorted(expected)


def test_keeps_only_first_occurrence(documents):
    passage = " ".join(generate_words("passage", 50))
    rows = make_numbered_rows(
        f"A {passage}", f"Bé\n{passage.upper()}\tend", passage, passage.split()[1:]
    )
    cleaned = dict(
        collect_sorted_tuples(remove_repeated_spans(documents(rows)), "doc_id", "text")
    )
    assert cleaned == dict([rows[0], (1, "Bé\nend"), rows[3]])


def test_remove_spans_preserves_schema_and_unaffected_rows(spark, documents):
    docs_df = documents(make_numbered_rows("a b c d e f", None, "", "g h"))
    spans = [(0, 1, 3), (0, 2, 3), (0, 2, 4), (0, 5, 99), (7, 0, 1)]
    result_df = remove_spans(
        docs_df, spark.createDataFrame(spans, ["doc_id", "start_word", "end_word"])
    )
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(result_df)[1:] == collect_sorted_tuples(docs_df)[1:]
    assert collect_sorted_tuples(result_df, "doc_id", "text", "n_chars", "rest")[0] == (
        0,
        "a e",
        3,
        "kept",
    )


def test_empty_input_returns_no_spans(documents):
    assert find_repeated_spans(documents([])).isEmpty()
