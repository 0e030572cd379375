"""Detect benchmark contamination in documents with a prefix-filtered containment join.

Each item is split into windows of consecutive words, each represented by its set of shingles. A
document that contains a window contains all of its shingles, so the prefix filter needs only one:
the least frequent in the corpus. That shingle is the join key between documents and windows.
Candidates then pass length and position filters and are verified word by word.

A small benchmark is broadcast as an index to avoid shuffling the corpus. A larger one uses
`window_join`, which gives the same result.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    octet_length,
    sort_array,
)

from touchline.llm import arrays
from touchline.llm.corpus import (
    split_into_blocks,
    document_texts,
    balanced_slices,
    map_blocks,
    share,
    sum_over_tasks,
    exclude_doc_ids,
)
from touchline.llm.item_windows import Windows, find_shingles
from touchline.llm.window_join import joined_overlap
from touchline.llm.words import ALPHANUMERIC, Words, split_words
from touchline.sources.scratch import materialize_with_metrics

WINDOW_WORDS = 10

# Broadcast threshold, in total bytes of benchmark item ids and texts.
BROADCAST_BYTES = 8 << 20

_CANDIDATE_BATCH_SIZE = 1 << 18
_OVERLAP_SCHEMA = (
    "doc_id long, n_words long, hit_words array<long>, item_ids array<string>"
)


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's `n_words`, the word positions covered by a matching benchmark window
    (`hit_words`), and the `item_ids` of those windows as sorted strings.

    `benchmark` must have `item_id` and `text`. An item shorter than `window_words` forms a single
    window; an item with no words has none. Items with a null id count toward `hit_words` but not
    `item_ids`, and rows that share an id are texts of the same item. Words are runs of ASCII
    letters, digits and non-ASCII characters. A null or empty document has no words and no hits.

    Texts are not truncated. Documents with a null id are dropped, duplicate ids keep the greatest
    text, other columns are ignored, and empty input returns an empty result.
    """
    typed_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    n_bytes = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    items, metrics = materialize_with_metrics(
        typed_df.distinct(), size=coalesce(n_bytes, lit(0))
    )
    overlap_fn = (
        _indexed_overlap if metrics["size"] <= broadcast_bytes else joined_overlap
    )
    overlap_df = overlap_fn(document_texts(documents), items, window_words)
    return overlap_df.withColumn("item_ids", sort_array(array_distinct("item_ids")))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents with any `benchmark_overlap` hits, preserving all columns."""
    overlap_df = benchmark_overlap(documents, benchmark, window_words)
    return exclude_doc_ids(documents, overlap_df.where("size(hit_words) > 0"))


class _ShingleLookup:
    """Finds a fixed set of shingle hashes in texts. `sizes` lists the shingle lengths in words."""

    def __init__(self, shingles: np.ndarray, sizes: list[int]):
        self._shingles = pd.Index(shingles)
        self._sizes = sizes

    def occurrences(self, words: Words) -> arrays.Columns:
        """Return the `shingle` index, `row` and word offset (`place`) of each occurrence."""
        get_indices = self._shingles.get_indexer
        matches = find_shingles(
            words, self._sizes, lambda hashes: get_indices(hashes) >= 0
        )
        return matches | {"shingle": get_indices(matches["hash"])}


class _PrefixIndex:
    """Inverted index from prefix shingles to benchmark windows."""

    def __init__(self, windows: Windows, prefixes: arrays.Columns, item_ids: pa.Array):
        self._windows, self._item_ids = windows, item_ids
        self._item_starts = arrays.counts_to_offsets(windows.item_counts)
        self._prefixes = arrays.select(prefixes, np.argsort(prefixes["hash"]))
        self._starts, self._counts = arrays.runs(self._prefixes["hash"])
        self._lookup = _ShingleLookup(
            self._prefixes["hash"][self._starts], windows.shingle_sizes()
        )

    def probe(self, block: pa.RecordBatch) -> dict:
        words = split_words(block["text"], ALPHANUMERIC)
        prefix_hits = self._lookup.occurrences(words)
        is_hit = np.zeros(len(words.hashes), bool)
        pairs = np.empty(0, np.int64)
        for start, end in balanced_slices(
            self._counts[prefix_hits["shingle"]], _CANDIDATE_BATCH_SIZE
        ):
            matches = self._contained(
                words, arrays.select(prefix_hits, slice(start, end))
            )
            is_hit[arrays.concat_ranges(matches["place"], matches["length"])] = True
            pairs = arrays.distinct(
                np.append(pairs, matches["row"] << 32 | matches["window"])
            )
        hits = np.flatnonzero(is_hit)
        rows = words.rows_of(hits)
        positions = hits - words.bounds[rows]
        return {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "hit_words": arrays.list_array(
                positions, np.bincount(rows, minlength=len(block))
            ),
            "item_ids": self._items_by_row(pairs >> 32, pairs & 0xFFFFFFFF, len(block)),
        }

    def _contained(self, words: Words, prefix_hits: arrays.Columns) -> arrays.Columns:
        """Verify the candidate windows at each prefix hit and return those that match in full."""
        counts = self._counts[prefix_hits["shingle"]]
        entries = arrays.concat_ranges(self._starts[prefix_hits["shingle"]], counts)
        windows = self._prefixes["window"][entries]
        rows = np.repeat(prefix_hits["row"], counts)
        offsets = (
            np.repeat(prefix_hits["place"], counts) - self._prefixes["offset"][entries]
        )
        lengths = self._windows.lengths[windows]
        max_positions = words.counts[rows] - lengths
        positions = offsets - words.bounds[rows]
        in_bounds = (
            (max_positions >= 0) & (positions >= 0) & (positions <= max_positions)
        )
        candidates = {
            "row": rows,
            "window": windows,
            "place": offsets,
            "length": lengths,
        }
        candidates = arrays.select(candidates, in_bounds)

        doc_hashes = words.hashes[
            arrays.concat_ranges(candidates["place"], candidates["length"])
        ]
        word_idx = arrays.concat_ranges(
            self._windows.starts[candidates["window"]], candidates["length"]
        )
        starts = arrays.counts_to_offsets(candidates["length"])[:-1]
        is_match = np.logical_and.reduceat(
            doc_hashes == self._windows.words[word_idx], starts
        )
        return arrays.select(candidates, is_match)

    def _items_by_row(
        self, rows: np.ndarray, windows: np.ndarray, size: int
    ) -> pa.ListArray:
        counts = self._windows.item_counts[windows]
        items = self._windows.items[
            arrays.concat_ranges(self._item_starts[windows], counts)
        ]
        pairs = arrays.distinct(np.repeat(rows, counts) << 32 | items)
        ids = self._item_ids.take(pairs & 0xFFFFFFFF)
        valid_pairs = pairs[ids.is_valid().to_numpy(zero_copy_only=False)]
        return arrays.list_array(
            ids.drop_null(), np.bincount(valid_pairs >> 32, minlength=size)
        )


def _indexed_overlap(
    texts: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    items = benchmark.toArrow()
    windows = Windows.of(split_words(items["text"], ALPHANUMERIC), window_words)
    shingles = windows.shingles()
    codes, unique_hashes = pd.factorize(shingles["hash"])
    counts = _count_corpus_shingles(texts, unique_hashes, windows.shingle_sizes())
    frequency_order = np.lexsort(
        [np.bincount(codes)[codes], counts[codes], shingles["window"]]
    )
    prefixes = arrays.select(
        shingles, frequency_order[arrays.runs(shingles["window"])[0]]
    )
    index = _PrefixIndex(windows, prefixes, items["item_id"].combine_chunks())
    broadcast_index = share(texts.sparkSession, index)
    return map_blocks(
        texts, lambda block: broadcast_index.value.probe(block), _OVERLAP_SCHEMA
    )


def _count_corpus_shingles(
    texts: DataFrame, shingles: np.ndarray, sizes: list[int]
) -> np.ndarray:
    lookup = share(texts.sparkSession, _ShingleLookup(shingles, sizes))
    num_shingles = len(shingles)

    def count_occurrences(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(num_shingles)
        for block in split_into_blocks(batches):
            matches = lookup.value.occurrences(split_words(block["text"], ALPHANUMERIC))
            np.add.at(counts, matches["shingle"], 1)
        return counts

    return sum_over_tasks(texts.select("text"), count_occurrences, num_shingles)
