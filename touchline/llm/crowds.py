"""Skew handling for passage signatures with too many windows for one task, e.g. a common footer.

No cap is applied. Instead, the shingles of all skewed windows are counted across the corpus, which
prunes most windows. A *source* needs a passage with enough repeated shingles. A *target* needs one
with enough shingles that occur earlier, including at least one not yet covered by a span. Identical
sources are deduplicated, and signatures that are still skewed are salted into a grid of bounded
cells, so that each source-target pair is compared in one cell.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    struct,
)

from touchline.llm import arrays
from touchline.llm.arrays import Columns
from touchline.llm.corpus import Corpus, map_blocks, join_texts
from touchline.llm.exchange import find_duplicate_keys
from touchline.llm.holders import (
    POSTINGS_SCHEMA,
    WINDOW_DTYPE,
    build_posting_rows,
    uncovered_shingle_mask,
)
from touchline.llm.words import NON_SPACE, rolling_hashes, split_words
from touchline.sources.scratch import materialize

_REPEAT_DTYPE = np.dtype(
    [("position", "i4"), ("first_position", "i4"), ("first_doc_id", "i8")]
)


@dataclass(frozen=True)
class SkewedWindowMatcher:
    """Matching steps for skewed windows, using parameters from a `PassageSearchConfig`.

    Each grid cell holds at most roughly `crowd` sources and `crowd` targets.
    """

    shingles: int
    shingle_words: int
    threshold: float
    crowd: int

    def documents(self, corpus: Corpus, windows: DataFrame) -> DataFrame:
        """Return the documents that may have a source among their packed `windows`, with the
        windows' word hashes (`codes`) and repeated shingles (`repeats`)."""
        schema = "doc_id long, windows binary, text binary"
        encoded = materialize(
            map_blocks(join_texts(windows, corpus.texts), _masked_word_codes, schema)
        )
        encoded_corpus = Corpus(encoded, corpus.stored_bytes)
        repeats = find_duplicate_keys(
            encoded_corpus,
            self._shingles,
            {},
            _pack_repeats,
            "doc_id long, repeats binary",
        )
        has_min_repeats = (
            length("repeats") >= self.threshold * self.shingles * _REPEAT_DTYPE.itemsize
        )
        joined = encoded.withColumnRenamed("text", "codes").join(
            repeats.filter(has_min_repeats), "doc_id"
        )
        return materialize(joined)

    def leads(self, block: pa.RecordBatch) -> Columns:
        """Return each uncovered target shingle that occurs earlier, with its first occurrence."""
        stats = _PassageStats(block, self)
        starts = np.flatnonzero(stats.largest_partner >= 0)
        in_target = (
            arrays.coverage_counts(starts, starts + self.shingles, len(stats.codes)) > 0
        )
        selected = np.flatnonzero((stats.gains & in_target)[stats.repeated])
        repeats = {name: stats.repeats[name][selected] for name in _REPEAT_DTYPE.names}
        return repeats | {"doc_id": stats.repeat_ids[selected]}

    def cells(self, documents: DataFrame) -> DataFrame:
        """Build postings for `match_postings`, with one salted `key` per signature and grid cell."""
        schema = f"{POSTINGS_SCHEMA}, least_size long, largest_partner double"
        windows = materialize(
            map_blocks(documents, self._sources, schema, column="codes")
        )
        min_sizes = materialize(
            windows.groupBy("key").agg(F.min("least_size").alias("least"))
        )
        targets = windows.join(min_sizes, "key").filter("largest_partner >= least")
        grid_columns = self._sides(targets, "columns")
        sources = materialize(
            windows.join(grid_columns, "key", "semi")
            .groupBy("key", "codes")
            .agg(
                F.min(struct("doc_id", "start", length("wanted").alias("n"))).alias(
                    "first"
                )
            )
            .selectExpr(
                "key", "codes", "first.*", "unhex(repeat('00', first.n)) AS wanted"
            )
        )
        grids = materialize(grid_columns.join(self._sides(sources, "rows"), "key"))

        def salt_keys(
            postings: DataFrame, hash_axis: str, replica_axis: str
        ) -> DataFrame:
            coords = {
                hash_axis: f"pmod(xxhash64(doc_id, start), {hash_axis})",
                replica_axis: "copy",
            }
            salted_key = f"xxhash64(key, {coords['rows']}, {coords['columns']}) AS key"
            replicated = postings.join(grids, "key").withColumn(
                "copy", explode(sequence(lit(0), col(replica_axis) - 1))
            )
            return replicated.selectExpr(
                "doc_id", salted_key, "start", "codes", "wanted"
            )

        return salt_keys(sources, "rows", "columns").union(
            salt_keys(targets, "columns", "rows")
        )

    def _sides(self, postings: DataFrame, axis: str) -> DataFrame:
        num_buckets = ceil(count("*") / self.crowd).alias(axis)
        return materialize(postings.groupBy("key").agg(num_buckets))

    def _shingles(self, block: pa.RecordBatch) -> Columns:
        codes, counts = arrays.from_binary(block["text"], np.uint32)
        bounds = arrays.counts_to_offsets(counts)
        offsets = np.flatnonzero(
            _window_word_mask(block, bounds, self.shingle_words - 1)
        )
        rows = np.searchsorted(bounds, offsets, "right") - 1
        return {
            "key": rolling_hashes(codes, self.shingle_words)[offsets],
            "doc_id": block["doc_id"].to_numpy()[rows],
            "position": offsets - bounds[rows],
        }

    def _sources(self, block: pa.RecordBatch) -> dict:
        """Return source postings, each with its minimum passage size and its `largest_partner`."""
        stats = _PassageStats(block, self)
        tail = self.shingle_words - 1
        windows, counts = arrays.from_binary(block["windows"], WINDOW_DTYPE)
        rows = arrays.counts_to_segment_ids(counts)
        starts = stats.bounds[rows] + windows["start"]
        widths = windows["length"] - tail
        widths -= self.shingles - 1
        passages = arrays.concat_ranges(starts, widths)
        offsets = arrays.counts_to_offsets(widths)[:-1]
        sizes = np.where(stats.is_source, stats.sizes, self.shingles + 1)
        min_sizes = np.minimum.reduceat(sizes[passages], offsets)
        source_idx = np.flatnonzero(min_sizes <= self.shingles)
        ids = block["doc_id"].take(rows[source_idx])
        return build_posting_rows(
            ids,
            windows[source_idx],
            starts[source_idx],
            stats.codes,
            stats.wanted,
            tail,
        ) | {
            "least_size": min_sizes[source_idx],
            "largest_partner": np.maximum.reduceat(
                stats.largest_partner[passages], offsets
            )[source_idx],
        }


class _PassageStats:
    """Shingle statistics for each passage in a block, indexed by the offset of its first word.

    `largest_partner` is the maximum shingle count of a matching passage, or -1 for non-targets.
    """

    def __init__(self, block: pa.RecordBatch, matcher: SkewedWindowMatcher):
        self.codes, counts = arrays.from_binary(block["codes"], np.uint32)
        self.bounds, size, width = (
            arrays.counts_to_offsets(counts),
            len(self.codes),
            matcher.shingles,
        )
        self.repeats, counts = arrays.from_binary(block["repeats"], _REPEAT_DTYPE)
        rows = arrays.counts_to_segment_ids(counts)
        positions = self.repeats["position"]
        self.repeat_ids = block["doc_id"].to_numpy()[rows]
        self.repeated = self.bounds[rows] + positions
        is_later_doc = self.repeat_ids != self.repeats["first_doc_id"]
        seen = self.repeated[
            is_later_doc | (positions != self.repeats["first_position"])
        ]
        self.wanted = uncovered_shingle_mask(
            block["spans"], self.bounds, matcher.shingle_words - 1
        )
        self.gains = self.wanted & (np.bincount(seen, minlength=size) > 0)

        def count_per_passage(
            offsets: np.ndarray, lookback: np.ndarray | int = width
        ) -> np.ndarray:
            return arrays.coverage_counts(
                np.maximum(offsets - lookback + 1, 0), offsets + 1, size
            )

        # Count distinct shingles: skip passages that also contain the previous occurrence.
        hashes = rolling_hashes(self.codes, matcher.shingle_words)[self.repeated]
        sorted_keys = np.sort(
            np.unique(hashes, return_inverse=True)[1] << 32 | self.repeated
        )
        gaps = np.diff(sorted_keys, prepend=-width)
        shared_counts = count_per_passage(
            sorted_keys & 0xFFFFFFFF, np.minimum(gaps, width)
        )
        self.sizes = shared_counts + width - count_per_passage(self.repeated)
        self.is_source = shared_counts >= matcher.threshold * self.sizes - 1e-9
        overlaps = self.sizes - (width - count_per_passage(seen)) + 1e-9
        is_target = overlaps >= matcher.threshold * self.sizes
        is_target &= count_per_passage(np.flatnonzero(self.gains)) > 0
        words_left = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(size)
        is_target &= words_left >= width + matcher.shingle_words - 1
        max_match_sizes = overlaps + overlaps / matcher.threshold - self.sizes
        self.largest_partner = np.where(is_target, max_match_sizes, -1)


def _window_word_mask(
    block: pa.RecordBatch, bounds: np.ndarray, tail: int = 0
) -> np.ndarray:
    """Return a mask of the words in `windows`, ignoring the last `tail` words of each window."""
    windows, counts = arrays.from_binary(block["windows"], WINDOW_DTYPE)
    starts = bounds[arrays.counts_to_segment_ids(counts)] + windows["start"]
    return (
        arrays.coverage_counts(starts, starts + windows["length"] - tail, bounds[-1])
        > 0
    )


def _masked_word_codes(block: pa.RecordBatch) -> dict:
    """Replace the text with word hashes, zeroing those outside `windows` so they compress well."""
    words = split_words(block["text"], NON_SPACE)
    codes = words.hashes.astype(np.uint32) * _window_word_mask(block, words.bounds)
    packed = arrays.binary_array(codes, words.counts)
    return {"doc_id": block["doc_id"], "windows": block["windows"], "text": packed}


def _pack_repeats(found: Columns) -> dict:
    order = np.argsort(found["doc_id"])
    starts, counts = arrays.runs(found["doc_id"][order])
    repeats = np.rec.fromarrays(
        [found[name][order] for name in _REPEAT_DTYPE.names], _REPEAT_DTYPE
    )
    ids = found["doc_id"][order[starts]]
    return {"doc_id": ids, "repeats": arrays.binary_array(repeats, counts)}
