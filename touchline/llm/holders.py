"""Match each window's passages against those of all earlier windows with the same key.

Each window probes the posting list of its rarest shingle first. It stops early once the remaining
candidates share too few shingles to match, or share none that is still uncovered by a span. A
frequent line therefore needs no comparisons and a frequent passage only a few, yet no candidate
that could cover another shingle is skipped.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm import arrays
from touchline.llm.corpus import balanced_slices
from touchline.llm.words import rolling_hashes

# `length` is in words; `later` is true for all but the earliest window of each key.
WINDOW_DTYPE = np.dtype(
    [("key", "i8"), ("start", "i4"), ("length", "i4"), ("later", "?")]
)
POSTINGS_SCHEMA = "doc_id long, key long, start int, codes binary, wanted binary"

_POSITION_COLUMNS = (
    "doc_id",
    "start_word",
    "end_word",
    "source_doc_id",
    "source_start_word",
)
_SPAN_TYPE = pa.struct(
    dict.fromkeys(_POSITION_COLUMNS, pa.int64()) | {"similarity": pa.float64()}
)
_WINDOW_BATCH_SIZE = 4096
_SOURCE_BATCH_SIZE = 64


def uncovered_shingle_mask(
    spans: pa.ListArray, bounds: np.ndarray, tail_words: int
) -> np.ndarray:
    """Flag the shingles, of `tail_words + 1` words each, that no span of their document covers."""
    rows, starts, ends = arrays.flatten_struct_lists(spans)
    return (
        arrays.coverage_counts(
            bounds[rows] + starts, bounds[rows] + ends - tail_words, bounds[-1]
        )
        == 0
    )


def build_posting_rows(
    doc_ids: pa.Array,
    windows: np.ndarray | arrays.Columns,
    offsets: np.ndarray,
    codes: np.ndarray,
    uncovered: np.ndarray,
    tail_words: int,
) -> dict:
    """Build `POSTINGS_SCHEMA` rows for windows starting at `offsets` in `codes` and `uncovered`."""
    lengths = windows["length"]
    shingle_counts = windows["length"] - tail_words
    return {
        "doc_id": doc_ids,
        **{name: windows[name].copy() for name in ("key", "start")},
        "codes": arrays.binary_array(
            codes[arrays.concat_ranges(offsets, lengths)], lengths
        ),
        "wanted": arrays.binary_array(
            uncovered[arrays.concat_ranges(offsets, shingle_counts)], shingle_counts
        ),
    }


def match_postings(
    windows: pa.Table, words: int, shingle_words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of passages that match a passage in an earlier window with the same `key`.

    Passages are `words` words long. Each window has a `doc_id`, a `start`, its 32-bit word `codes`
    and a `wanted` mask that flags the shingles still to be covered by a span.
    """
    keys = windows["key"].to_numpy()
    order = np.lexsort(
        [windows["start"].to_numpy(), windows["doc_id"].to_numpy(), keys]
    )
    # Among duplicate windows only the earliest is a source; the rest matter only as targets.
    content_ids = (
        windows["codes"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    is_source = ~pd.Index(arrays.combine_hashes(keys, content_ids)[order]).duplicated()
    is_target = pc.match_substring(windows["wanted"], "\x01").to_numpy()[order]
    keep_mask = is_source | is_target
    order = order[keep_mask]
    is_source = is_source[keep_mask]
    windows = windows.take(order).append_column("is_source", pa.array(is_source))
    _, group_sizes = arrays.runs(keys[order])
    bounds = arrays.counts_to_offsets(group_sizes)
    for start, end in balanced_slices(group_sizes, _WINDOW_BATCH_SIZE):
        index = _InvertedIndex(
            windows[bounds[start] : bounds[end]], words, shingle_words, threshold
        )
        yield pa.RecordBatch.from_struct_array(
            pa.array(list(index.spans()), _SPAN_TYPE)
        )


class _InvertedIndex:
    """Inverted index from (key, shingle) to the windows that contain it, in corpus order.

    The shingles of all windows are concatenated, and a passage is identified by the position of
    its first shingle.
    """

    def __init__(
        self, windows: pa.Table, words: int, shingle_words: int, threshold: float
    ):
        self._words = words
        self._shingle_words = shingle_words
        self._threshold = threshold
        self._width = width = words - shingle_words + 1
        self._ids = windows["doc_id"].to_numpy()
        self._starts = windows["start"].to_numpy()
        uncovered, counts = arrays.from_binary(windows["wanted"], np.bool_)
        self._wanted = uncovered.copy()
        self._rows, self._bounds = rows, bounds = arrays.counts_to_segment_ids(
            counts
        ), arrays.counts_to_offsets(counts)
        codes, lengths = arrays.from_binary(windows["codes"], np.uint32)
        keys = windows["key"].to_numpy().view(np.uint64)
        positions = np.arange(len(rows))
        shingle_starts = arrays.concat_ranges(
            arrays.counts_to_offsets(lengths)[:-1], counts
        )
        hashes = rolling_hashes(codes, shingle_words)[shingle_starts] + keys[rows]
        self._numbers = shingle_ids = np.unique(hashes, return_inverse=True)[1]

        # Count a shingle once per passage: skip passages that also contain its previous occurrence.
        order = arrays.stable_argsort(shingle_ids)
        self._reach = np.empty(len(rows), np.int64)
        gaps = np.diff(shingle_ids[order] << 32 | order, prepend=-width)
        self._reach[order] = np.minimum(gaps, width)

        is_source = windows["is_source"].to_numpy()
        entries = shingle_ids << 32 | rows
        self._postings = postings = arrays.distinct(entries[is_source[rows]])
        self._sources = postings & 0xFFFFFFFF
        self._list_ends = np.empty(len(rows), np.int64)
        self._list_ends[order] = np.searchsorted(postings, entries[order])
        self._earlier = (
            self._list_ends
            - arrays.counts_to_offsets(np.bincount(postings >> 32))[shingle_ids]
        )

        self._is_passage = positions + width <= bounds[rows + 1]
        range_starts = np.maximum(positions - self._reach + 1, 0)
        self._sizes = arrays.coverage_counts(range_starts, positions + 1, len(rows))
        key_starts, lengths = arrays.runs(keys[rows])
        min_sizes = np.minimum.reduceat(
            np.where(self._is_passage, self._sizes, width), key_starts
        )
        self._least_sizes = np.repeat(min_sizes, lengths)

    def spans(self) -> Iterator[tuple]:
        """Yield matching spans, probing candidates for all windows at once in growing batches."""
        positions = np.arange(len(self._rows))
        remaining = self._earlier.copy()
        seen_pairs, batch_size = np.empty(0, np.int64), 1
        while len(candidates := self._promising(positions, remaining[positions] > 0)):
            in_candidate = (
                arrays.coverage_counts(
                    candidates, candidates + self._width, len(positions)
                )
                > 0
            )
            active = positions[in_candidate & (remaining[positions] > 0)]
            row_starts, lengths = arrays.runs(self._rows[active])
            min_remaining = np.minimum.reduceat(remaining[active], row_starts)
            rarest = active[remaining[active] == min_remaining.repeat(lengths)]
            probe_counts = np.minimum(remaining[rarest], batch_size)
            sources = self._sources[
                arrays.concat_ranges(
                    self._list_ends[rarest] - remaining[rarest], probe_counts
                )
            ]
            pairs = arrays.distinct(
                self._rows[rarest].repeat(probe_counts) << 32 | sources
            )
            pairs = np.setdiff1d(pairs, seen_pairs, assume_unique=True)
            for pair in self._worth_comparing(pairs).tolist():
                yield from self._compare(pair >> 32, pair & 0xFFFFFFFF)
            remaining[rarest] -= probe_counts
            positions, _ = self._places_of(self._rows[active[row_starts]])
            seen_pairs = np.append(seen_pairs, pairs)
            batch_size = min(2 * batch_size, _SOURCE_BATCH_SIZE)

    def _worth_comparing(self, pairs: np.ndarray) -> np.ndarray:
        """Keep the (target, source) pairs whose whole source window could match a target passage."""
        filtered = [pairs[:0]]
        for start in range(0, len(pairs), _WINDOW_BATCH_SIZE):
            batch = pairs[start : start + _WINDOW_BATCH_SIZE]
            positions, counts = self._places_of(batch >> 32)
            repeated_pairs = batch.repeat(counts)
            entries = self._numbers[positions] << 32 | repeated_pairs & 0xFFFFFFFF
            found = self._postings.take(
                np.searchsorted(self._postings, entries), mode="clip"
            )
            candidates = self._promising(positions, found == entries)
            rows = repeated_pairs[candidates] >> 32
            sources = repeated_pairs[candidates] & 0xFFFFFFFF
            distances = (
                self._starts[rows]
                + positions[candidates]
                - self._bounds[rows]
                - self._starts[sources]
            )
            is_disjoint = (self._ids[rows] != self._ids[sources]) | (
                distances >= self._words
            )
            filtered.append(arrays.distinct(repeated_pairs[candidates[is_disjoint]]))
        return np.concatenate(filtered)

    def _promising(self, positions: np.ndarray, available: np.ndarray) -> np.ndarray:
        """Return the start indices, into `positions` (whole windows only), of passages that could
        match using the `available` shingles and gain coverage of an uncovered shingle.
        """
        cumulative_gains = arrays.counts_to_offsets(available & self._wanted[positions])
        starts = np.flatnonzero(
            cumulative_gains[self._width :] > cumulative_gains[: -self._width]
        )
        starts = starts[self._is_passage[positions[starts]]]
        available_idx = np.flatnonzero(available)
        range_starts = np.maximum(
            available_idx - self._reach[positions[available_idx]] + 1, 0
        )
        overlaps = arrays.coverage_counts(
            range_starts, available_idx + 1, len(positions)
        )
        return starts[self._may_match(positions[starts], overlaps[starts])]

    def _places_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self._bounds[rows + 1] - self._bounds[rows]
        return arrays.concat_ranges(self._bounds[rows], counts), counts

    def _compare(self, row: int, source: int) -> Iterator[tuple]:
        """Compare all passages of two windows, yield any new span and mark its shingles covered."""
        uncovered = self._wanted[self._bounds[row] : self._bounds[row + 1]]
        if not uncovered.any():
            return
        (positions, members), (source_positions, source_members) = map(
            self._members, (row, source)
        )
        equal = self._numbers[positions, None] == self._numbers[source_positions]
        target_idx = np.arange(len(members))[:, None]
        source_idx = np.arange(len(source_members))
        overlaps = members @ equal @ source_members.T
        sizes = (
            self._sizes[positions[target_idx]]
            + self._sizes[source_positions[source_idx]]
        )
        similarity = overlaps / (sizes - overlaps)
        start = self._starts[row]
        source_start = self._starts[source]
        if self._ids[row] == self._ids[source]:
            similarity[source_start + source_idx + self._words > start + target_idx] = 0
        max_similarity = similarity.max(axis=1)
        matching = np.flatnonzero(max_similarity >= self._threshold)
        if not len(matching):
            return
        # All passages in a window overlap, so the matching ones form one contiguous span.
        shared = matching[0] + np.flatnonzero(
            equal[matching[0] : matching[-1] + self._width].any(axis=1)
        )
        if uncovered[shared].any():
            first, last = shared[0], shared[-1]
            uncovered[first : last + 1] = False
            aligned = first - matching[0] + similarity[matching[0]].argmax()
            occurrences = np.flatnonzero(equal[first])
            source_span_start = (
                source_start + occurrences[np.abs(occurrences - aligned).argmin()]
            )
            end = start + last + self._shingle_words
            yield self._ids[row], start + first, end, self._ids[
                source
            ], source_span_start, max_similarity.max()

    def _members(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's positions and an indicator matrix of each passage's distinct shingles."""
        positions = np.arange(self._bounds[row], self._bounds[row + 1])
        offsets = positions - positions[: len(positions) - self._width + 1, None]
        return positions, ((offsets >= 0) & (offsets < self._reach[positions])).astype(
            np.float32
        )

    def _may_match(self, passages: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
        """Check if the overlaps would meet the threshold against the key's smallest passage."""
        unions = self._sizes[passages] + np.maximum(
            self._least_sizes[passages] - overlaps, 0
        )
        return overlaps / unions >= self._threshold
