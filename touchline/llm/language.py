"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2014).

The kernel counts the byte n-grams of length one to four that are present in both texts, normalized
so that self-similarity is 1. A one-vs-rest ridge regression is fitted for each language in the span
of a set of landmark texts (the Nystroem method).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, xxhash64

from touchline.llm import arrays
from touchline.llm.corpus import (
    document_texts,
    map_blocks,
    share,
    sum_over_tasks,
    join_texts,
    exclude_doc_ids,
)
from touchline.session import get_task_count
from touchline.sources.scratch import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.5

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_TEXT_BATCH_SIZE = 32

# Typical document size. A much longer text would contain some n-grams from every language.
_CHUNK_BYTES = 4096
_NON_LETTER_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# For n = 1 to 4: a mask that extracts an n-gram from four bytes, and an odd multiplier to hash it.
_GRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_MULTIPLIERS = arrays.mix_hash(_GRAM_MASKS).astype(np.uint32) | 1


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training parameters. Up to `texts_per_language` labelled texts are sampled by id hash.

    `landmarks` is the total number of landmark texts, split evenly across all languages.
    """

    texts_per_language: int = 1000
    landmarks: int = 256
    ridge: float = 1e-3


@dataclass(frozen=True)
class LanguageModel:
    """Per-language regressions, expressed as one weight per n-gram.

    The kernel is an inner product of presence vectors, so the landmark vectors can be premultiplied
    by their coefficients. Scoring a batch is then a single matrix product. With more languages than
    landmarks, the two `factors` are smaller than their product and are stored separately.
    """

    languages: tuple[str, ...]
    factors: tuple[np.ndarray, ...]


def fit_language_model(
    labelled: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit on documents with a `lang` and at least one letter; return an empty model if none exist."""
    sample = _sample_per_language(
        document_texts(labelled, "lang"), config.texts_per_language
    )
    landmark_table = sample.orderBy("rank", "lang").limit(config.landmarks).toArrow()
    languages = tuple(
        sorted(row.lang for row in sample.filter("rank = 1").select("lang").collect())
    )
    if not languages:
        return LanguageModel((), ())

    presence = np.vstack(
        list(_presence_batches(landmark_table["text"].combine_chunks()))
    )
    active_features = np.flatnonzero(presence.any(axis=0))
    shared_landmarks = share(sample.sparkSession, presence[:, active_features])
    shape = len(presence), len(presence) + len(languages)

    def accumulate_normal_equations(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        landmarks = _normalize_rows(shared_landmarks.value)
        sums = np.zeros(shape)
        for batch in batches:
            matrices = _presence_batches(batch["text"])
            kernel = np.vstack(
                [
                    _normalize_rows(matrix)[:, active_features] @ landmarks.T
                    for matrix in matrices
                ]
            )
            targets = np.equal.outer(batch["lang"].to_pylist(), languages)
            sums += kernel.T.astype(np.float64) @ np.hstack([kernel, targets])
        return sums.ravel()

    num_partitions = min(get_task_count(sample.sparkSession), len(languages))
    sums = sum_over_tasks(
        sample.repartition(num_partitions),
        accumulate_normal_equations,
        shape[0] * shape[1],
    )
    gram, moments = np.hsplit(sums.reshape(shape), [len(presence)])
    landmarks = _normalize_rows(shared_landmarks.value)
    # Diagonal jitter keeps the system nonsingular when two landmarks are the same text.
    penalty = config.ridge * (landmarks @ landmarks.T + 1e-2 * np.eye(len(landmarks)))
    factors = landmarks.T, np.linalg.solve(gram + penalty, moments).astype(np.float32)
    first_factor, *other_factors = (
        factors if len(languages) > len(landmarks) else [np.matmul(*factors)]
    )
    weights = np.zeros((_NUM_FEATURES, first_factor.shape[1]), np.float32)
    weights[active_features] = first_factor
    return LanguageModel(languages, (weights, *other_factors))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict `lang_pred` and its `score` for each document, using only its full text.

    The score is the predicted language's fraction of the total positive regression output. For a
    long text, outputs are summed over chunks of a few kilobytes, weighted by letter count. The
    result is `und` with a score of 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically.

    Texts are not truncated. Rows with a null id are dropped, duplicate ids keep their maximum
    text, other columns are ignored, and empty input produces an empty result.
    """
    texts = document_texts(documents)
    if not model.languages:
        return texts.selectExpr(
            "doc_id", f"'{UNDETERMINED}' AS lang_pred", "0D AS score"
        )
    shared_model = share(texts.sparkSession, model)

    def predict(block: pa.RecordBatch) -> dict:
        languages, (weights, *other_factors) = (
            shared_model.value.languages,
            shared_model.value.factors,
        )
        raw_scores = reduce(
            np.matmul, other_factors, _regression_scores(block["text"], weights)
        )
        positive_scores = np.maximum(raw_scores, 0, dtype=np.float64)
        confidence = positive_scores.max(axis=1) / np.maximum(
            positive_scores.sum(axis=1), 1e-30
        )
        has_letter = block["readable"].to_numpy(zero_copy_only=False)
        predicted_idx = np.where(has_letter, raw_scores.argmax(axis=1), len(languages))
        return {
            "doc_id": block["doc_id"],
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(predicted_idx),
            "score": np.round(confidence * has_letter, 4),
        }

    flagged_texts = texts.withColumn("readable", _has_letter())
    return map_blocks(
        flagged_texts, predict, "doc_id long, lang_pred string, score double"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep documents classified as one of the model's languages with a score of at least
    `min_score`, preserving all columns. An empty model drops only texts without letters.
    """
    if not model.languages:
        return exclude_doc_ids(
            documents, document_texts(documents).filter(~_has_letter())
        )
    is_low_confidence = (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
    return exclude_doc_ids(
        documents, identify_languages(documents, model).filter(is_low_confidence)
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _sample_per_language(labelled: DataFrame, texts_per_language: int) -> DataFrame:
    """Take a stratified sample of the texts with the lowest id hashes in each language.

    Only the lowest hash range is sorted; it is sized to contain over twice the rows needed.
    """
    eligible = labelled.filter(col("lang").isNotNull() & _has_letter())
    ids = materialize(eligible.select("doc_id", col("lang").cast("string")))
    uniform_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_ids = (
        ids.join(materialize(ids.groupBy("lang").count()), "lang")
        .filter(uniform_hash * col("count") <= 2 * texts_per_language + 50)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("lang").orderBy(uniform_hash))
        )
        .filter(col("rank") <= texts_per_language)
        .drop("count")
    )
    return materialize(join_texts(materialize(sampled_ids), labelled.drop("lang")))


def _regression_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum each text's chunk scores, weighted by letter count. Non-ASCII bytes count as letters."""
    chunks_by_text = [
        _split_into_chunks(text or b"")
        for text in texts.cast(pa.large_binary()).tolist()
    ]
    chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
    chunk_scores = []
    for presence in _presence_batches(pa.array(chunks, pa.large_binary())):
        norms = np.sqrt([[np.count_nonzero(row)] for row in presence])
        chunk_scores.append(presence.astype(np.float32) @ weights / norms)
    letter_counts = [
        [len(chunk.translate(None, _NON_LETTER_BYTES))] for chunk in chunks
    ]
    offsets = arrays.counts_to_offsets(
        [len(text_chunks) for text_chunks in chunks_by_text]
    )[:-1]
    return np.add.reduceat(np.vstack(chunk_scores) * letter_counts, offsets)


def _split_into_chunks(text: bytes) -> list[bytes]:
    """Split the text into evenly sized chunks that overlap just enough to preserve every n-gram."""
    num_chunks = max(len(text) // _CHUNK_BYTES, 1)
    bounds = (len(text) * i // num_chunks for i in range(num_chunks + 1))
    return [text[start : end + len(_GRAM_MASKS) - 1] for start, end in pairwise(bounds)]


def _presence_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a boolean presence matrix of hashed n-grams for each batch of texts."""
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = texts.slice(start, _TEXT_BATCH_SIZE).cast(pa.large_binary()).tolist()
        presence = np.zeros((len(batch), _NUM_FEATURES), bool)
        for row, text in zip(presence, batch):
            padded = b" " + (text or b"").lower() + b"   "
            four_grams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))
            for offset in range(0, len(four_grams), _NUM_FEATURES):
                ngrams = four_grams[offset : offset + _NUM_FEATURES] & _GRAM_MASKS
                row[(ngrams * _MULTIPLIERS >> 32 - _FEATURE_BITS).astype(np.intp)] = (
                    True
                )
        yield presence


def _normalize_rows(presence: np.ndarray) -> np.ndarray:
    return presence / np.sqrt(
        np.count_nonzero(presence, axis=1, keepdims=True), dtype=np.float32
    )
