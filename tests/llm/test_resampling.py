import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    grams,
    make_numbered_rows,
    generate_words,
    write_table,
)
from tests.support.datasets import rows_of, collect_sorted_tuples
from touchline.llm import queries, resampling
from touchline.llm.corpus import read_table
from touchline.session import scoped_settings


def test_importance_weights_match_ngram_count_ratios(documents):
    texts = [generate_words(i, 5 + i, vocabulary=3 + i % 3) for i in range(30)]
    docs_df = documents(make_numbered_rows(*texts))
    model = resampling.fit_importance_model(
        docs_df.filter("doc_id % 3 = 0"), docs_df, smoothing=0.5
    )
    features = [grams(words, 1) + grams(words, 2) for words in texts]
    target_counts = Counter(sum(features[::3], []))
    raw_counts = Counter(sum(features, []))
    scale = target_counts.total() / raw_counts.total()
    log_ratios = {
        gram: math.log((target_counts[gram] + 0.5) / (scale * raw_counts[gram] + 0.5))
        for gram in raw_counts
    }
    log_ratio_sums = [sum(map(log_ratios.get, ngrams)) for ngrams in features]
    assert collect_sorted_tuples(
        resampling.compute_importance_weights(docs_df, model)
    ) == [
        (
            doc_id,
            len(ngrams),
            pytest.approx(log_ratio_sums[doc_id]),
            pytest.approx(log_ratio_sums[doc_id] / len(ngrams)),
        )
        for doc_id, ngrams in enumerate(features)
    ]


def test_stopword_fragments_do_not_outrank_real_documents(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.01", name)
        for name in ("documents", "labels")
    )
    fragments_df = spark.createDataFrame(
        [(-1, "of the"), (-2, ", and")], "doc_id long, text string"
    )
    docs_df = docs_df.select("doc_id", "text").union(fragments_df)
    target_df = docs_df.join(labels_df.filter("quality = 1"), "doc_id", "semi")
    weights_df = resampling.compute_importance_weights(
        docs_df, resampling.fit_importance_model(target_df, docs_df)
    )
    ranks = collect_sorted_tuples(
        resampling.gumbel_top_k(weights_df, 0.5).filter("doc_id < 0"), "rank"
    )
    assert min(ranks)[0] > 250


def test_ranks_by_log_weight_plus_gumbel_noise_and_breaks_ties_by_lowest_id(spark):
    # Floating-point rounding drops the noise from the largest weights, so they tie.
    weights_df = spark.range(50).selectExpr(
        "id AS doc_id", "IF(id % 7 = 3, 1e30, id / 9) log_weight"
    )
    hashed = collect_sorted_tuples(weights_df.select("*", xxhash64("doc_id", lit(5))))
    draws = {
        doc_id: weight - math.log(-math.log(id_hash % 2**64 / 2**64))
        for doc_id, weight, id_hash in hashed
    }
    ranked = collect_sorted_tuples(
        resampling.gumbel_top_k(weights_df, 0.2, seed=5), "rank", "doc_id"
    )
    assert ranked == list(
        enumerate(sorted(draws, key=lambda doc_id: -draws[doc_id]), start=1)
    )


def test_samples_proportionally_to_weights_and_ranks_across_partitions(spark):
    weights_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = resampling.gumbel_top_k(weights_df, share=0.05)
    ranks, draws, selected, doc_ids = zip(
        *collect_sorted_tuples(ranked_df, "rank", "draw", "selected", "doc_id")
    )
    assert ranks == tuple(range(1, 40_001)) and list(draws) == sorted(
        draws, reverse=True
    )
    assert selected == (True,) * 2000 + (False,) * 38_000
    assert sum(doc_id % 2 for doc_id in doc_ids[:2000]) == pytest.approx(1490, abs=70)


def test_filters_low_quality_documents_in_held_out_set(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, data_root / "sf0.01", name)
        for name in ("documents", "labels")
    )
    target_df = docs_df.join(
        labels_df.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id", "semi"
    )
    weights_df = resampling.compute_importance_weights(
        docs_df, resampling.fit_importance_model(target_df, docs_df)
    )
    held_out_df = resampling.gumbel_top_k(weights_df, 0.8).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    selection_rates = dict(
        collect_sorted_tuples(
            held_out_df.groupBy("quality").agg(expr("avg(int(selected))"))
        )
    )
    assert selection_rates[1] > 0.85 and selection_rates[0] < 0.15


@pytest.mark.parametrize(
    ("rows", "labels", "selected"),
    [
        (
            EDGE_CASE_ROWS,
            [
                (9005, 1, None),
                (9005, 1, 0),
                (9006, 0, 1),
                (9010, None, 0),
                (None, 0, 0),
            ],
            7,
        ),
        (EDGE_CASE_ROWS, [], 11),
        ([], [], 0),
    ],
)
def test_handles_edge_cases_and_empty_tables(
    spark, documents, tmp_path, rows, labels, selected
):
    documents(rows)
    write_table(
        tmp_path,
        "labels",
        labels,
        doc_id=pa.int64(),
        quality=pa.int32(),
        toxic=pa.int32(),
    )
    result = rows_of(queries.quality_resampling(spark, tmp_path))
    assert sorted(row["doc_id"] for row in result) == sorted(deduplicate_by_id(rows))
    assert sum(row["selected"] for row in result) == selected
    rows_without_ngrams = [row for row in result if not row["n_grams"]]
    assert all(
        row["log_weight"] is None and not row["selected"] for row in rows_without_ngrams
    )
