import random
from itertools import combinations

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
from touchline.llm import jaccard, queries


def generate_near_duplicates() -> list:
    """Generate near duplicates above and below the threshold, transitive chains and short texts."""
    rng, texts = random.Random(1), []
    for cluster_id in range(12):
        members = [generate_words(cluster_id, rng.randint(30, 160))]
        for i in range(14):
            members.append(
                apply_random_edits(
                    rng.choice(members), (cluster_id, i), rng.randint(0, 4)
                )
            )
        texts += members
    texts += [generate_words(i, rng.randint(1, 22), vocabulary=2) for i in range(120)]
    # Three of four shingles are shared, so the Jaccard similarity is exactly at the threshold.
    texts += ["a b c d e f g", "a b c d e f g h", "a b c d e f"]
    rng.shuffle(texts)
    return make_numbered_rows(*texts) + EDGE_CASE_ROWS


def shingle_sets(rows: list) -> dict[int, frozenset]:
    words_by_id = {
        doc_id: non_space_words(text)
        for doc_id, text in sorted(deduplicate_by_id(rows).items())
    }
    return {
        doc_id: frozenset(grams(words, min(5, len(words) or 1)))
        for doc_id, words in words_by_id.items()
    }


def find_similar_pairs(sets: dict, threshold: float) -> dict[tuple, float]:
    pairs = combinations(
        [(doc_id, shingles) for doc_id, shingles in sets.items() if shingles], 2
    )
    similarities = {
        (i, j): len(a & b) / (len(a) + len(b) - len(a & b)) for (i, a), (j, b) in pairs
    }
    return {pair: score for pair, score in similarities.items() if score >= threshold}


def test_groups_match_brute_force(spark, documents, tmp_path):
    documents(generate_near_duplicates())
    sets = shingle_sets(generate_near_duplicates())
    groups = {doc_id: {doc_id} for doc_id in sets}
    for left, right in find_similar_pairs(sets, 0.75):
        merged = groups[left] | groups[right]
        groups.update(dict.fromkeys(merged, merged))
    expected = [
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in sets.items()
    ]
    assert collect_sorted_tuples(queries.jaccard_join(spark, tmp_path)) == expected


@pytest.mark.parametrize("threshold", [0.4, 0.75])
def test_pairs_match_brute_force(documents, threshold):
    result = jaccard.similar_pairs(documents(generate_near_duplicates()), threshold)
    sets = shingle_sets(generate_near_duplicates())
    set_ids = dict(collect_sorted_tuples(result.members, "doc_id", "set_id"))
    assert set_ids.keys() == sets.keys() and all(
        sets[k] == sets[v] for k, v in set_ids.items()
    )
    distinct_sets = {
        doc_id: shingles
        for doc_id, shingles in sets.items()
        if set_ids[doc_id] == doc_id
    }
    expected = find_similar_pairs(distinct_sets, threshold)
    assert max(expected.values()) < 1
    assert collect_sorted_tuples(result.links) == [
        (*pair, score) for pair, score in expected.items()
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each `_verify` call."""
    original_verify, pair_counts = jaccard._verify, []

    def verify_spy(pairs, *args, **kwargs):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    return pair_counts


def test_join_prunes_candidate_pairs_of_templated_documents(documents, compared):
    rng = random.Random(0)
    lines = [generate_words(("line", i), 8) for i in range(10)]
    templated_texts = (
        [
            word
            for i, line in enumerate(lines)
            for word in (*line, f"f{i}v{rng.randrange(10)}")
        ]
        for _ in range(2000)
    )
    groups = jaccard.find_similar_groups(
        documents(make_numbered_rows(*templated_texts))
    )
    assert groups.filter("doc_id != component_id").count() < 10 and compared[1] < 200


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    documents, compared
):
    rows = make_numbered_rows(
        *(
            apply_random_edits(generate_words("base", 150), seed, 2)
            for seed in range(1500)
        )
    )
    groups = jaccard.find_similar_groups(documents(rows))
    assert set(collect_sorted_tuples(groups, "component_id")) == {(0,)}
    assert sum(compared) < 10 * len(rows)


def test_empty_input_returns_no_groups(documents):
    assert jaccard.find_similar_groups(documents([])).isEmpty()
