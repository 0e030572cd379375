"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted on hashed unigrams and bigrams, one for the target and one for
the full raw corpus. A document's weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    log,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    try_divide,
    xxhash64,
)

from touchline.llm.arrays import counts_to_offsets, counts_to_segment_ids
from touchline.llm.corpus import (
    split_into_blocks,
    document_texts,
    map_blocks,
    sum_over_tasks,
)
from touchline.llm.words import NON_SPACE, split_words
from touchline.sources.scratch import materialize

BUCKETS = 1 << 16


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw corpus probability for each hash bucket."""

    log_ratios: np.ndarray


def fit_importance_model(
    target: DataFrame,
    raw: DataFrame,
    num_buckets: int = BUCKETS,
    smoothing: float = 10.0,
) -> ImportanceModel:
    """Fit an importance model from all n-gram counts in the target and raw documents.

    Raw counts are scaled to the target total and `smoothing` is added to every bucket on both
    sides, so low-count buckets have a ratio near 1. If the target is empty, all ratios are 1.
    """
    target_counts, raw_counts = (
        _bucket_counts(documents, num_buckets) for documents in (target, raw)
    )
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return ImportanceModel(
        np.log((target_counts + smoothing) / (expected_counts + smoothing))
    )


def compute_importance_weights(
    documents: DataFrame, model: ImportanceModel
) -> DataFrame:
    """Compute each document's `n_grams` and `log_weight`, the sum of its n-gram log ratios.

    The weight is null for documents with no words. Because it is a sum, long texts get extreme
    values and very short texts stay near zero. Use `mean_log_ratio`, the mean per n-gram, to
    compare texts of different lengths.

    Texts are not truncated. Rows with a null id are dropped, duplicate ids keep the maximum text,
    other columns are ignored, and empty input returns an empty result.
    """
    broadcast_log_ratios = documents.sparkSession.sparkContext.broadcast(
        model.log_ratios
    )

    def compute_block_weights(block: pa.RecordBatch) -> dict:
        features, row_indices = _extract_hashed_features(
            block["text"], len(broadcast_log_ratios.value)
        )
        counts = np.bincount(row_indices, minlength=len(block))
        sums = np.bincount(
            row_indices, broadcast_log_ratios.value[features], len(block)
        )
        weights = pa.array(sums, pa.float64(), mask=counts == 0)
        return {"doc_id": block["doc_id"], "n_grams": counts, "log_weight": weights}

    schema = "doc_id long, n_grams long, log_weight double"
    weighted = map_blocks(document_texts(documents), compute_block_weights, schema)
    return weighted.withColumn("mean_log_ratio", try_divide("log_weight", "n_grams"))


def gumbel_top_k(weighted: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Sample a fraction `share` of the rows in proportion to their weights, rounding the count.

    Adds `draw` (log weight plus noise), its 1-based `rank` and `selected`. The noise depends only
    on `doc_id` and `seed`, ties are broken by lowest id, and rows with a null weight are never
    selected. Ranks are computed from a range-partitioned sort and its partition sizes.
    """
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    perturbed = materialize(
        weighted.withColumn("draw", col("log_weight") - log(-log(uniform)))
    )
    # The generated id holds the partition id in the upper bits and the row index in the lower 33.
    ordered = perturbed.orderBy(desc("draw"), "doc_id")
    indexed = materialize(ordered.withColumn("rank", monotonically_increasing_id()))
    partition_id = shiftright("rank", 33).cast("int")
    row_index = col("rank") % 2**33
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = counts_to_offsets(
        [sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)]
    )
    ranked = indexed.withColumn("rank", lit(offsets)[partition_id] + row_index + 1)
    is_top_k = col("rank") <= round(share * int(offsets[-1]))
    return ranked.withColumn("selected", is_top_k & col("draw").isNotNull())


def _extract_hashed_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of each unigram and bigram.

    Tokens are words and runs of punctuation.
    """
    words = split_words(texts, NON_SPACE, marks_apart=True)
    hashes, counts = zip(words.grams(1), words.grams(2))
    features = (np.concatenate(hashes) >> 32) * np.uint64(num_buckets) >> 32
    return features.view(np.int64), np.concatenate(
        [counts_to_segment_ids(count) for count in counts]
    )


def _bucket_counts(documents: DataFrame, num_buckets: int) -> np.ndarray:
    def count_features(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(num_buckets, np.int64)
        for block in split_into_blocks(batches):
            counts += np.bincount(
                _extract_hashed_features(block["text"], num_buckets)[0],
                minlength=num_buckets,
            )
        return counts

    return sum_over_tasks(
        document_texts(documents).select("text"), count_features, num_buckets
    )
