import random
from itertools import pairwise

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    deduplicate_by_id,
    grams,
    make_numbered_rows,
)
from tests.support.datasets import collect_sorted_tuples
from touchline.llm import queries
from touchline.llm.automaton import ROOT, SuffixAutomaton
from touchline.llm.license_texts import NOTICES, PHRASES
from touchline.llm.licenses import scan_licenses

TOKENS = st.lists(st.integers(0, 2), max_size=12)
NOTICE_BY_LABEL = {label: text for text, label in NOTICES.items()}


@given(st.lists(TOKENS, max_size=3), TOKENS)
def test_automaton_finds_longest_matches_and_end_positions(templates, text):
    def find_ends(pattern: list) -> list[tuple]:
        return [
            (template_index, start + len(pattern))
            for template_index, template in enumerate(templates)
            for start, ngram in enumerate(grams(template, len(pattern)))
            if list(ngram) == pattern
        ]

    automaton = SuffixAutomaton(templates)
    state = ROOT
    length = 0
    for end, token in enumerate(text, 1):
        state, length = automaton.step(state, length, token)
        assert length == max(
            (end - s for s in range(end) if find_ends(text[s:end])), default=0
        )
        assert not length or automaton.ends[state] == find_ends(
            text[end - length : end]
        )


def test_phrase_detection_matches_brute_force(spark, documents, tmp_path):
    rng = random.Random(2)
    fragments = [
        "GNU General Public",
        "gnu",
        "License",
        "apache",
        "CC",
        "by",
        "MIT",
        "é",
        "licensed",
    ]
    separators = [" ", "-", ",\n", "_", ""]
    texts = (
        "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randint(1, 40))
        )
        for _ in range(300)
    )
    rows = make_numbered_rows(*texts, *NOTICES) + EDGE_CASE_ROWS
    documents(rows)
    expected = []
    for doc_id, text in sorted(deduplicate_by_id(rows).items()):
        words = alphanumeric_words(text)
        matches = [
            (start, label)
            for phrase, label in PHRASES.items()
            for start, ngram in enumerate(grams(words, len(phrase.split())))
            if b" ".join(ngram) == phrase.encode()
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc_id, len(words), len(matches), *start_bounds, ",".join(labels))
        )
    actual = collect_sorted_tuples(queries.license_scan(spark, tmp_path))
    assert [row[:6] for row in actual] == expected
    for phrase_labels, labels, score in (row[5:8] for row in actual):
        assert set(phrase_labels.split(",")) - {""} <= set(
            labels.split(",")
        ) and score == bool(labels)


def test_modified_notices_are_detected_and_distinguished_from_similar_licenses(
    documents,
):
    customized_notice = NOTICE_BY_LABEL["mit"].replace(
        "any person", "Jo Example and friends"
    )
    interleaved_notice = " filler ".join(NOTICE_BY_LABEL["mit"].split())
    rows = make_numbered_rows(
        "intro words " + customized_notice.replace("publish", "print") + " more words",
        NOTICE_BY_LABEL["lgpl"].replace("2.1", "3"),
        interleaved_notice,
        "Licensed under CC BY-NC 4.0. All rights reserved.",
    )
    findings_per_doc = [
        findings
        for _, _, findings in collect_sorted_tuples(scan_licenses(documents(rows)))
    ]
    labels = [
        {finding["label"] for finding in findings} for findings in findings_per_doc
    ]
    assert labels == [
        {"mit"},
        {"lgpl"},
        set(),
        {"cc-by", "cc-by-nc", "all-rights-reserved"},
    ]
    [notice], num_words = findings_per_doc[0], len(
        alphanumeric_words(NOTICE_BY_LABEL["mit"])
    )
    assert (notice["start_word"], notice["end_word"]) == (2, num_words + 4)
    assert notice["coverage"] == (num_words - 3) / num_words


def test_match_chains_cover_unmodified_spans_of_notice(spark, documents, tmp_path):
    rng = random.Random(6)
    notice = b" ".join(alphanumeric_words(NOTICE_BY_LABEL["mit"])).decode()
    words, texts, expected = notice.split(), [], []
    for doc_id in range(60):
        edit_positions = sorted(rng.sample(range(len(words)), doc_id // 3))
        texts.append(
            ["changed" if i in edit_positions else word for i, word in enumerate(words)]
        )
        spans = [
            (a + 1, b)
            for a, b in pairwise([-1, *edit_positions, len(words)])
            if b - a > 5
        ]
        coverage = sum(end - start for start, end in spans) / len(words)
        finding = (
            (coverage, "mit", spans[0][0], spans[-1][1])
            if coverage >= 0.5
            else (None,) * 4
        )
        expected.append(finding)
    documents(make_numbered_rows(*texts))
    assert [
        row[8:] for row in collect_sorted_tuples(queries.license_scan(spark, tmp_path))
    ] == expected


def test_tied_notices_resolve_to_first(documents):
    notices = {"a b c d e f x": "first", "a b c d e f y": "second"}
    result = scan_licenses(documents(make_numbered_rows("a b c d e f")), {}, notices)
    assert collect_sorted_tuples(result, "findings.label") == [(["first"],)]


def test_detects_single_word_phrase(documents):
    result = scan_licenses(
        documents(make_numbered_rows("under WTFPL terms")), {"wtfpl": "own"}, {}
    )
    assert collect_sorted_tuples(result, "findings.start_word") == [([1],)]


def test_empty_input_returns_no_findings(documents):
    assert scan_licenses(documents([])).isEmpty()
