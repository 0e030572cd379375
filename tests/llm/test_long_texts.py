"""Verify that queries process a synthetic multi-megabyte text without truncating it."""

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_numbered_rows,
    generate_words,
    write_benchmark,
    write_documents,
    write_table,
)
from tests.support.datasets import collect_sorted_tuples
from touchline.llm import queries

ENDING = [*generate_words("ending", 58), "mit", "license"]
LONG = generate_words("long", 400_000 - len(ENDING), 10**7) + ENDING

CASES = [
    (queries.suffix_array_dedup, "max(end_word)", 400_000),
    (queries.jaccard_join, "max(n_shingles) FILTER (WHERE component_id = 0)", 399_996),
    (queries.license_scan, "max(last_word)", 399_998),
    (queries.masked_lm_scores, "max(n_tokens)", 400_000),
    (
        queries.sequence_packing,
        "sum(length) = max(doc_tokens) AND sum(length) > 1e6",
        True,
    ),
    (queries.benchmark_decontamination, "max(n_hit)", 12),
    (queries.substring_dedup, "max(end_word)", 400_000),
    (queries.quality_resampling, "max(n_grams)", 799_999),
    (queries.document_fingerprints, "max(array_max(anchors.position)) > 399980", True),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("long")
    write_documents(spark, data_dir, make_numbered_rows(["another", *LONG[1:]], LONG))
    write_benchmark(data_dir, [(1, " ".join(ENDING[-12:]))])
    column_types = dict.fromkeys(["doc_id", "quality", "toxic"], pa.int64())
    write_table(data_dir, "labels", [(0, 1, 0)], **column_types)
    return data_dir


@pytest.mark.parametrize(("query", "measure", "expected"), CASES)
def test_long_text_is_not_truncated(spark, folder, query, measure, expected):
    assert collect_sorted_tuples(
        query(spark, folder).filter("doc_id = 1").selectExpr(measure)
    ) == [(expected,)]
