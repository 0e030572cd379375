import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import EDGE_CASE_ROWS, deduplicate_by_id
from tests.support.datasets import collect_sorted_tuples
from touchline.llm import queries
from touchline.llm.corpus import read_table
from touchline.llm.language import (
    LanguageTrainingConfig,
    _sample_per_language,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

# Three synthetic languages. The first two have identical letter frequencies.
SYLLABLES = {
    "ka": ["ka", "ti", "mo"],
    "ko": ["ko", "ta", "mi"],
    "xe": ["жу", "ле", "xe"],
}


def generate_sentence(language: str, seed: int, num_words: int = 20) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


def generate_labelled_rows(count: int) -> list[tuple]:
    return [
        (i, generate_sentence(lang, i), lang)
        for i, lang in zip(range(count), [*SYLLABLES] * count)
    ]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    predictions = queries.language_id(spark, data_dir).filter("held_out")
    with_labels = predictions.join(read_table(spark, data_dir, "documents"), "doc_id")
    assert with_labels.agg(expr("avg(int(lang = lang_pred))")).first()[0] > 0.98


def test_held_out_labels_do_not_leak_and_edge_cases_are_handled(
    spark, documents, tmp_path
):
    rows = [
        (doc_id, text, "zz" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in generate_labelled_rows(150)
    ]
    documents([*rows, *EDGE_CASE_ROWS, (9100, "12 34", "digits")])
    predictions = {
        doc_id: rest
        for doc_id, *rest in collect_sorted_tuples(queries.language_id(spark, tmp_path))
    }
    assert predictions.keys() == {*range(150), *deduplicate_by_id(EDGE_CASE_ROWS), 9100}
    assert [predictions[doc_id][1] for doc_id, _, _ in rows] == [
        lang for _, _, lang in generate_labelled_rows(150)
    ]
    for doc_id, (held_out, language, score) in predictions.items():
        assert held_out == is_held_out(doc_id) and 0 <= score <= 1
        assert language in (
            ["und"] if doc_id in (9001, 9002, 9003, 9004, 9100) else SYLLABLES
        )


def test_long_text_is_not_truncated_and_evenly_mixed_text_is_dropped(documents):
    mixed_text = " ".join(generate_sentence(language, 0) for language in SYLLABLES)
    docs = documents(
        [
            *generate_labelled_rows(60),
            (100, "0 " * 100_000 + generate_sentence("xe", 1)),
            (101, mixed_text),
        ]
    )
    model = fit_language_model(
        docs, LanguageTrainingConfig(texts_per_language=10, landmarks=12)
    )
    assert (100, "xe") in collect_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred"
    )
    assert collect_sorted_tuples(filter_by_language_score(docs, model), "doc_id") == [
        (i,) for i in (*range(60), 100)
    ]


def test_supports_more_languages_than_landmarks(documents):
    # Each synthetic language has its own small vocabulary.
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyz"
    vocabularies = [
        ["".join(rng.choices(letters, k=7)) for _ in range(6)] for _ in range(600)
    ]
    rows = [
        (i, " ".join(rng.sample(vocabularies[i % 600], 6)), f"l{i % 600}")
        for i in range(1200)
    ]
    docs = documents(rows)
    predictions = collect_sorted_tuples(
        identify_languages(docs, fit_language_model(docs)), "doc_id", "lang_pred"
    )
    # Only 256 of the 600 languages have their own landmark.
    assert len(
        set(predictions) & {(doc_id, lang) for doc_id, _, lang in rows}
    ) > 0.75 * len(rows)


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(documents):
    def kernel(left: str, right: str) -> float:
        padded = (f" {text}   ".encode() for text in (left, right))
        a, b = (
            {data[i:][:k] for i in range(len(data) - 3) for k in (1, 2, 3, 4)}
            for data in padded
        )
        return len(a & b) / (len(a) * len(b)) ** 0.5

    train_rows = generate_labelled_rows(45)
    mixed_rows = [
        (
            100 + i,
            f"{generate_sentence('ka', i, 9 - i)} {generate_sentence('xe', i, i)}",
        )
        for i in range(1, 9)
    ]
    gram = np.array(
        [[kernel(a[1], b[1]) for b in train_rows] for a in train_rows + mixed_rows]
    )
    targets = np.equal.outer([lang for *_, lang in train_rows], list(SYLLABLES))
    raw_scores = np.maximum(
        gram[45:] @ np.linalg.solve(gram[:45] + 1e-3 * np.eye(45), targets), 0
    )
    docs = documents(train_rows + mixed_rows)
    model = fit_language_model(docs, LanguageTrainingConfig(texts_per_language=15))
    _, languages, scores = zip(
        *collect_sorted_tuples(identify_languages(docs, model))[45:]
    )
    assert list(languages) == [
        list(SYLLABLES)[best] for best in raw_scores.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        raw_scores.max(axis=1) / raw_scores.sum(axis=1), abs=0.005
    )


def test_sampling_fills_per_language_limit_and_ties_resolve_to_first_language(
    documents,
):
    rows = [(i, "the same words", "bbbbba"[i % 6]) for i in range(3000)]
    docs = documents(rows)
    sample = _sample_per_language(docs.select("doc_id", "text", "lang"), 500)
    assert collect_sorted_tuples(sample.groupBy("lang").count()) == [
        ("a", 500),
        ("b", 500),
    ]
    predictions = identify_languages(
        docs, fit_language_model(docs, LanguageTrainingConfig(texts_per_language=500))
    )
    assert set(collect_sorted_tuples(predictions, "lang_pred", "score")) == {("a", 0.5)}


def test_multi_megabyte_text_with_many_distinct_ngrams_is_kept(documents):
    # Append a random word to each sentence so the number of distinct n-grams keeps growing.
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyz"
    lines = [
        f"{generate_sentence('ka', i)} {''.join(rng.choices(letters, k=12))}"
        for i in range(25_000)
    ]
    docs = documents(
        [
            *generate_labelled_rows(60),
            (100, " ".join(lines)),
            (101, " ".join(lines[:30])),
        ]
    )
    model = fit_language_model(
        docs, LanguageTrainingConfig(texts_per_language=10, landmarks=12)
    )
    *_, (_, language, score), (_, _, short_score) = collect_sorted_tuples(
        identify_languages(docs, model)
    )
    assert language == "ka" and score == pytest.approx(short_score, abs=0.1)
    assert (100,) in collect_sorted_tuples(
        filter_by_language_score(docs, model), "doc_id"
    )


@pytest.mark.parametrize("rows", [[], [(1, "words"), (2, "123")]])
def test_language_is_undetermined_without_training_labels(documents, rows):
    docs = documents(rows)
    model = fit_language_model(docs)
    assert collect_sorted_tuples(identify_languages(docs, model)) == [
        (doc_id, "und", 0.0) for doc_id, _ in rows
    ]
    assert (
        collect_sorted_tuples(filter_by_language_score(docs, model), "doc_id", "text")
        == rows[:1]
    )
