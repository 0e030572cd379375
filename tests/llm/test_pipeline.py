import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    apply_random_edits,
    generate_words,
    write_benchmark,
)
from tests.support.datasets import collect_sorted_tuples
from touchline.sources.scratch import materialize


def test_each_stage_removes_only_expected_content(spark, documents, tmp_path):
    original = generate_words("original", 120)
    passage = generate_words("passage", 60)
    item = generate_words("item", 15)
    texts = {
        1: original,
        2: original,
        3: apply_random_edits(original, 0, 1),
        4: generate_words(4, 90) + passage,
        5: passage + generate_words(5, 90),
        6: generate_words(6, 40) + item[2:12],
        7: generate_words(7, 40) + item[2:11],
    }
    rows = [
        (doc_id, " ".join(words), "xx") for doc_id, words in texts.items()
    ] + EDGE_CASE_ROWS
    input_docs = docs = documents(rows)
    write_benchmark(tmp_path, [(1, " ".join(item))])
    dropped_ids = {
        "language_id": {9001, 9002, 9003, 9004},
        "jaccard_join": {2, 3, 9006, 2**63 - 1},
        "substring_dedup": set(),
        "benchmark_decontamination": {6},
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    expected = deduplicate_by_id(rows)
    for name, stage in filter_stages:
        # Duplicate every row and add rows with a null id before each stage.
        docs = materialize(docs.union(docs).union(input_docs.filter("doc_id IS NULL")))
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids[name]
        }
        assert docs.dtypes == input_docs.dtypes
        assert collect_sorted_tuples(docs, "doc_id", "row") == [
            (doc_id, "kept") for doc_id in sorted(expected)
        ], name

    changed = {
        doc_id: text
        for doc_id, text in collect_sorted_tuples(docs, "doc_id", "text")
        if text != expected[doc_id]
    }
    assert changed.keys() == {5, 9011} and changed[5] == " ".join(generate_words(5, 90))
    chunks = packing_stage(spark, docs, str(tmp_path))
    assert {
        doc_id for (doc_id,) in collect_sorted_tuples(chunks, "doc_id")
    } == expected.keys()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[1:4]).values())
def test_downstream_filters_preserve_null_and_empty_texts(
    spark, documents, tmp_path, stage
):
    docs = documents([(1, None), (2, None), (3, ""), (4, "")])
    write_benchmark(tmp_path, [(1, "an item")])
    assert collect_sorted_tuples(
        stage(spark, docs, str(tmp_path))
    ) == collect_sorted_tuples(docs)


def test_pipeline_handles_empty_tables(spark, documents, tmp_path):
    documents([])
    write_benchmark(tmp_path, [])
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    assert chunks.isEmpty() and "sequence_id" in chunks.columns
