"""Vectorized tokenization of a batch of texts into hashed words and n-grams.

Words are compared by 64-bit hashes of their UTF-8 bytes, after ASCII lowercasing.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    combine_hashes,
    mix_hash,
    counts_to_segment_ids,
    concat_ranges,
    raw_bytes,
)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases ASCII and maps separators to spaces."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


NON_SPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
ALPHANUMERIC = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Flattened word hashes for a batch of texts; text `i` starts at index `bounds[i]`.

    `offsets` holds each word's starting byte offset in the concatenated texts.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all n-grams of `size` words and the n-gram count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return (
            rolling_hashes(self.hashes, size)[concat_ranges(self.bounds[:-1], counts)],
            counts,
        )

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and their row indices.

        A text with at least one word but fewer than `size` yields a single shingle.
        """
        ngram_hashes, counts = self.grams(size)
        hashes = [ngram_hashes]
        row_indices = [counts_to_segment_ids(counts)]
        for length in range(1, size):
            short_rows = np.flatnonzero(self.counts == length)
            word_hashes = self.hashes[
                concat_ranges(self.bounds[short_rows], np.full(len(short_rows), length))
            ]
            hashes.append(rolling_hashes(word_hashes, length)[::length])
            row_indices.append(short_rows)
        return np.concatenate(hashes), np.concatenate(row_indices)


def split_words(
    texts: pa.Array, translation_table: bytes, marks_apart: bool = False
) -> Words:
    """Tokenize texts using `NON_SPACE` or `ALPHANUMERIC`. Null texts yield no tokens.

    With `marks_apart`, each run of ASCII punctuation is a separate token.
    """
    data, text_bounds = raw_bytes(texts)
    normalized = data.translate(translation_table)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    if marks_apart:
        is_punctuation = np.frombuffer(data.translate(ALPHANUMERIC), np.uint8) == ord(
            " "
        )
        continues_word[1:-1] &= is_punctuation[1:] == is_punctuation[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        hash_slices(normalized, starts, ends),
        np.searchsorted(starts, text_bounds),
        starts,
    )


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` slice in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix_hash(uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64)
    long_slices = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    chunks = uint64_view[starts[slice_ids] + chunk_offsets]
    chunks &= _BYTE_PREFIX_MASKS[np.minimum(lengths[slice_ids] - chunk_offsets, 8)]
    hashes[long_slices] += np.add.reduceat(
        combine_hashes(chunks, chunk_offsets), counts_to_offsets(extra_chunks)[:-1]
    )
    return hashes


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` values."""
    window_count = max(len(values) - size + 1, 0)
    hashes = np.full(window_count, size, np.uint64)
    for offset in range(size):
        hashes *= GOLDEN_RATIO_64
        hashes += values[offset : offset + window_count]
    return mix_hash(hashes)
