"""Exact substring deduplication using a sparse suffix array.

Only suffixes that start at a minimiser are indexed: in every window of `min_words` words (a
*passage*), the suffix whose leading n-gram (its *head*) has the lowest hash. The minimiser depends
only on the passage, so all copies select the same suffix. The selected suffixes are sorted,
adjacent ones are compared to find their longest common prefix (LCP), and each match is extended to
the left.

A suffix with a unique head cannot match, so context words are fetched only for duplicate heads.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, row_number, xxhash64

from touchline.llm import arrays
from touchline.llm.arrays import Columns
from touchline.llm.corpus import Corpus, map_blocks, join_texts
from touchline.llm.exchange import find_duplicate_keys
from touchline.llm.spans import remove_spans, merge_spans
from touchline.llm.words import NON_SPACE, rolling_hashes, split_words
from touchline.sources.scratch import materialize

MIN_WORDS = 50

# Suffixes that share a head are salted into partitions of about this size to limit skew.
SUFFIXES_PER_PARTITION = 20_000

# `before` and `after`: how many words the passages that selected a suffix extend beyond its head.
_CONTEXT_LAYOUT = {"before": np.uint16, "after": np.uint16}
_CANDIDATE_FIELDS = ("position", "before", "after", "count")
_CANDIDATE_SCHEMA = "doc_id long, " + ", ".join(
    f"{name} array<long>" for name in _CANDIDATE_FIELDS
)
_SUFFIX_SCHEMA = (
    "doc_id long, position long, before long, after long, count long, "
    "head long, rightward binary, leftward binary"
)
_MATCH_SCHEMA = (
    "doc_id long, start_word long, end_word long, is_first boolean, passage long"
)


def find_repeated_spans(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    part_suffixes: int = SUFFIXES_PER_PARTITION,
) -> DataFrame:
    """Find the spans covered by passages of at least `min_words` words that repeat in the corpus.

    Returns `doc_id`, `start_word`, `end_word` and `is_first`, which flags spans made up of first
    occurrences, ordered by id and then position. Matching ignores ASCII case and the type of
    whitespace. Null texts, empty texts and texts shorter than `min_words` produce no spans.

    Texts are not truncated. Rows with a null id are dropped, duplicate ids are resolved by keeping
    the maximum text, and other columns are ignored. Empty input produces an empty result.
    """
    if not 2 <= min_words < 1 << 16:
        raise ValueError("min_words must be between 2 and 65535.")
    head_words = max(1, 2 * min_words // 5)
    window_args = {"head_words": head_words, "flank": min_words - head_words}
    corpus = Corpus.of(documents)
    candidates = find_duplicate_keys(
        corpus,
        partial(_extract_minimisers, **window_args),
        _CONTEXT_LAYOUT,
        _group_by_document,
        _CANDIDATE_SCHEMA,
    )
    candidate_texts = join_texts(materialize(candidates), corpus.texts)
    salt = pmod(xxhash64("doc_id", "position"), ceil(col("count") / part_suffixes))
    suffixes = map_blocks(
        candidate_texts, partial(_read_suffixes, **window_args), _SUFFIX_SCHEMA
    )
    suffixes = suffixes.withColumn("shard", pmod(F.hash("head", salt), corpus.shards))
    match_shard = partial(_match_suffixes, part_suffixes=part_suffixes, **window_args)
    matches = materialize(corpus.map_shards(suffixes, match_shard, _MATCH_SCHEMA))
    spans = matches.filter("passage IS NULL").unionByName(_match_across_parts(matches))
    return merge_spans(spans, "is_first")


def remove_repeated_spans(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Keep only the first occurrence of each passage. See `remove_spans` for the output."""
    return remove_spans(
        documents, find_repeated_spans(documents, min_words).filter("NOT is_first")
    )


def _extract_minimisers(block: pa.RecordBatch, head_words: int, flank: int) -> Columns:
    head_hashes, counts = split_words(block["text"], NON_SPACE).grams(head_words)
    offsets = arrays.counts_to_offsets(counts)
    rolling_min = arrays.tag_with_index(head_hashes)
    width = 1
    while width <= flank:
        step = min(width, flank + 1 - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    passage_starts = arrays.concat_ranges(offsets[:-1], np.maximum(counts - flank, 0))
    run_starts, run_lengths = arrays.runs(rolling_min[passage_starts])
    minimisers = arrays.extract_tagged_index(rolling_min[passage_starts[run_starts]])
    rows = np.searchsorted(offsets, minimisers, "right") - 1
    before = minimisers - passage_starts[run_starts]
    return {
        "key": head_hashes[minimisers],
        "doc_id": block["doc_id"].to_numpy()[rows],
        "position": minimisers - offsets[rows],
        "before": before,
        "after": flank - before + run_lengths - 1,
    }


def _group_by_document(kept: Columns) -> dict:
    kept = arrays.select(kept, np.lexsort([kept["position"], kept["doc_id"]]))
    starts, counts = arrays.runs(kept["doc_id"])
    list_columns = {
        name: arrays.list_array(kept[name].astype(np.int64), counts)
        for name in _CANDIDATE_FIELDS
    }
    return {"doc_id": kept["doc_id"][starts]} | list_columns


def _read_suffixes(block: pa.RecordBatch, head_words: int, flank: int) -> dict:
    """Return one row per candidate suffix: its head and context on each side, nearest word first."""
    words = split_words(block["text"], NON_SPACE)
    rows = arrays.counts_to_segment_ids(block["position"].value_lengths().to_numpy())
    candidates = {name: block[name].flatten().to_numpy() for name in _CANDIDATE_FIELDS}
    starts = words.bounds[rows] + candidates["position"]
    distances = np.arange(flank)
    word_hashes = words.hashes.astype(np.uint32)

    def gather_context(indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
        context = word_hashes.take(indices, mode="clip") * (
            distances < lengths[:, None]
        )
        return arrays.binary_array(context.ravel(), np.full(len(rows), flank))

    return {
        "doc_id": block["doc_id"].to_numpy()[rows],
        **candidates,
        "head": rolling_hashes(words.hashes, head_words)[starts].view(np.int64),
        "rightward": gather_context(
            starts[:, None] + head_words + distances, candidates["after"]
        ),
        "leftward": gather_context(
            starts[:, None] - 1 - distances, candidates["before"]
        ),
    }


def _build_suffix_array(table: pa.Table, flank: int) -> tuple[Columns, np.ndarray]:
    """Return the sorted suffixes and their LCP array.

    Each LCP entry is the number of words after the head that a suffix shares with the previous
    one, or -1 if their heads differ.
    """
    suffixes = {
        name: table[name].to_numpy() for name in ("doc_id", "head", *_CANDIDATE_FIELDS)
    }
    for name in ("rightward", "leftward"):
        suffixes[name] = arrays.from_binary(table[name], np.uint32)[0].reshape(
            -1, flank
        )
    sort_keys = np.hstack(
        [suffixes["head"][:, None].view(np.uint32), suffixes["rightward"]]
    )
    order = np.argsort(sort_keys.view(f"S{4 * sort_keys.shape[1]}").ravel())
    suffixes = arrays.select(suffixes, order)
    heads = suffixes["head"]
    words = suffixes["rightward"]
    lcp = np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
    return suffixes, np.concatenate([[-1], np.where(heads[1:] == heads[:-1], lcp, -1)])


def _match_suffixes(
    shard: pa.Table, head_words: int, flank: int, part_suffixes: int
) -> Iterator[pa.RecordBatch]:
    """Sort one shard's suffixes and yield the spans covered by their matches.

    Adjacent suffixes that match on `flank - left` words to the right share a full passage if they
    also match on `left` words to the left. For a head salted across partitions, the first local
    occurrence of each passage is emitted with its `passage` hash for matching across partitions.
    """
    suffixes, lcp = _build_suffix_array(shard, flank)
    corpus_order = np.lexsort([suffixes["position"], suffixes["doc_id"]])
    is_salted = suffixes["count"] > part_suffixes
    left_hashes = _prefix_hashes(suffixes["leftward"], suffixes["head"])
    right_hashes = _prefix_hashes(suffixes["rightward"], suffixes["head"])
    is_original, is_duplicate = np.zeros((2, len(lcp), flank + 1), bool)

    def build_spans(rows, max_left, min_left, is_first, passage=None) -> pa.RecordBatch:
        columns = {
            "doc_id": suffixes["doc_id"][rows],
            "start_word": suffixes["position"][rows] - max_left,
            "end_word": suffixes["position"][rows] - min_left + head_words + flank,
            "is_first": np.full(len(rows), is_first),
            "passage": pa.nulls(len(rows), pa.int64()) if passage is None else passage,
        }
        return pa.record_batch(columns)

    for left in range(flank + 1):
        has_context = (suffixes["before"] >= left) & (suffixes["after"] >= flank - left)
        rows = corpus_order[has_context[corpus_order]]
        lcp_groups = np.cumsum(lcp < flank - left)
        match_keys = arrays.combine_hashes(lcp_groups[rows], left_hashes[left, rows])
        order = np.argsort(match_keys, kind="stable")
        starts, counts = arrays.runs(match_keys[order])
        first_rows = rows[order[starts]]
        is_duplicate[rows, left], is_duplicate[first_rows, left] = True, False
        is_deferred = is_salted[first_rows]
        is_original[first_rows[(counts > 1) & ~is_deferred], left] = True
        if len(rows := first_rows[is_deferred]):
            passage = arrays.combine_hashes(
                left_hashes[left, rows], right_hashes[flank - left, rows]
            )
            yield build_spans(
                rows, left, left, counts[is_deferred] > 1, passage.view(np.int64)
            )

    for mask, is_first in ((is_original, True), (is_duplicate, False)):
        rows = np.flatnonzero(mask.any(axis=1))
        max_left = flank - mask[rows, ::-1].argmax(axis=1)
        yield build_spans(rows, max_left, mask[rows].argmax(axis=1), is_first)


def _prefix_hashes(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry [n, i] hashes seed `i` and the first `n` words of row `i`."""
    hashes = np.empty((words.shape[1] + 1, len(words)), np.uint64)
    hashes[0] = arrays.mix_hash(seeds)
    for length, column in enumerate(words.T):
        hashes[length + 1] = arrays.mix_hash(hashes[length] + column)
    return hashes


def _match_across_parts(matches: DataFrame) -> DataFrame:
    """Match first occurrences across salted partitions, each with at most one row per passage."""
    by_passage = Window.partitionBy("passage")
    return (
        matches.filter("passage IS NOT NULL")
        .withColumn("repeats", col("is_first") | (count("*").over(by_passage) > 1))
        .withColumn(
            "is_first",
            row_number().over(by_passage.orderBy("doc_id", "start_word")) == 1,
        )
        .filter("repeats")
        .drop("repeats")
    )
