import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    deduplicate_by_id,
    grams,
    non_space_words,
    make_numbered_rows,
)
from tests.support.datasets import collect_sorted_tuples
from touchline.llm import corpus
from touchline.llm.words import ALPHANUMERIC, NON_SPACE, split_words
from touchline.operators import joins

TEXTS = st.lists(st.none() | st.text("aAb \n\x0b\x1c\x00.é ", max_size=40), max_size=6)


def assert_same_classes(hashes: np.ndarray, values: list) -> None:
    assert len(hashes) == len(values)
    assert (
        len(set(zip(hashes.tolist(), values)))
        == len(set(values))
        == len(set(hashes.tolist()))
    )


@pytest.mark.parametrize(
    ("rule", "split"),
    [(NON_SPACE, non_space_words), (ALPHANUMERIC, alphanumeric_words)],
    ids="ab",
)
@given(texts=TEXTS)
def test_hashes_match_if_and_only_if_words_match(rule, split, texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], rule)
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert_same_classes(words.hashes, [word for text in texts for word in split(text)])
    assert_same_classes(
        words.grams(3)[0], [ngram for text in texts for ngram in grams(split(text), 3)]
    )


def test_punctuation_can_be_tokenized_separately():
    assert split_words(
        pa.array(["Yes!! it's"]), NON_SPACE, marks_apart=True
    ).counts == [5]


def test_blocks_are_bounded_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["aaaa", None, "bb", "c" * 20, "", "d"]})
    block_texts = [
        block["text"].to_pylist()
        for block in corpus.split_into_blocks([batch, batch[:0]], size=5)
    ]
    assert block_texts == [["aaaa", None, "bb"], ["c" * 20], ["", "d"]]


def test_deduplicates_documents_by_id(documents):
    assert dict(
        collect_sorted_tuples(corpus.document_texts(documents(EDGE_CASE_ROWS)))
    ) == deduplicate_by_id(EDGE_CASE_ROWS)


def test_exclude_doc_ids_handles_prefilter_false_positives(
    spark, documents, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    docs_df = documents(make_numbered_rows(*["text"] * 300))
    excluded_ids_df = spark.range(0, 100, 2).toDF("doc_id")
    assert (
        joins.split_by_candidate_keys(docs_df, excluded_ids_df, "doc_id")[0].count()
        > 100
    )
    filtered_df = corpus.exclude_doc_ids(docs_df, excluded_ids_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (n,) for n in range(300) if n % 2 or n >= 100
    ]


@pytest.mark.parametrize("bound", [0, 10])
def test_filters_by_doc_ids_with_and_without_broadcast(
    spark, documents, monkeypatch, bound
):
    monkeypatch.setattr(corpus, "BROADCAST_IDS", bound)
    ids_df = spark.createDataFrame([(1,), (1,), (None,), (9,)], "doc_id int")
    assert collect_sorted_tuples(
        corpus.filter_by_doc_ids(documents(make_numbered_rows("a", "b")), ids_df),
        "text",
    ) == [("b",)]


def test_materializes_only_shuffled_input(documents):
    docs_df = documents(make_numbered_rows("a", "b"))
    assert set(corpus.Corpus.of(docs_df).texts.inputFiles()) == set(
        docs_df.inputFiles()
    )
    shuffled_df = corpus.Corpus.of(docs_df.repartition(col("text"))).texts
    assert set(shuffled_df.inputFiles()).isdisjoint(docs_df.inputFiles())


def test_shared_objects_unpickle_without_package_installed(spark, tmp_path):
    shared = corpus.share(spark, split_words(pa.array(["two words"]), NON_SPACE))
    script = f"import pickle; print(pickle.load(open({shared._path!r}, 'rb')).counts)"
    assert (
        subprocess.check_output([sys.executable, "-I", "-c", script], cwd=tmp_path)
        == b"[2]\n"
    )
