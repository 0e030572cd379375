"""Split benchmark items into windows and shingles, and search texts for those shingles."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from touchline.llm import arrays
from touchline.llm.words import Words, rolling_hashes

SHINGLE_WORDS = 3


@dataclass(frozen=True)
class Windows:
    """The distinct windows of a set of items. Window `w` spans `lengths[w]` entries of `words` from
    `starts[w]` and maps to `item_counts[w]` entries of `items`, which is ordered by window.
    """

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_counts: np.ndarray

    @classmethod
    def of(cls, words: Words, window_words: int) -> "Windows":
        hashes, items = words.shingles(window_words)
        _, counts = arrays.runs(items)
        starts = words.bounds[items] + arrays.concat_ranges(
            np.zeros_like(counts), counts
        )
        order = np.argsort(hashes)
        run_starts, item_counts = arrays.runs(hashes[order])
        unique_idx = order[run_starts]
        lengths = np.minimum(words.counts[items[unique_idx]], window_words)
        return cls(words.hashes, starts[unique_idx], lengths, items[order], item_counts)

    def shingles(self) -> arrays.Columns:
        """Return each shingle's `hash`, `window` and `offset`. A window shorter than
        `SHINGLE_WORDS` forms a single shingle."""
        sizes = np.minimum(self.lengths, SHINGLE_WORDS)
        counts = self.lengths - sizes + 1
        window_ids = arrays.counts_to_segment_ids(counts)
        positions = arrays.concat_ranges(self.starts, counts)
        hashes = np.empty(len(positions), np.uint64)
        for size in self.shingle_sizes():
            size_mask = sizes[window_ids] == size
            hashes[size_mask] = rolling_hashes(self.words, size)[positions[size_mask]]
        return {
            "hash": hashes,
            "window": window_ids,
            "offset": positions - self.starts[window_ids],
        }

    def shingle_sizes(self) -> list[int]:
        return np.flatnonzero(
            np.bincount(np.minimum(self.lengths, SHINGLE_WORDS))
        ).tolist()


def find_shingles(
    words: Words, sizes: list[int], is_wanted: Callable[[np.ndarray], np.ndarray]
) -> arrays.Columns:
    """Return the `hash`, `row` and start position (`place`) of each shingle of the given sizes
    whose hash satisfies `is_wanted`."""
    matches = []
    for size in sizes or [SHINGLE_WORDS]:
        hashes = rolling_hashes(words.hashes, size)
        positions = np.flatnonzero(is_wanted(hashes))
        rows = words.rows_of(positions)
        in_bounds = positions + size <= words.bounds[rows + 1]
        matches.append(
            arrays.select(
                {"hash": hashes[positions], "row": rows, "place": positions}, in_bounds
            )
        )
    return arrays.concatenate(matches)
