"""Longest common subsequence (LCS) ratios for an Arrow batch of string pairs.

Spark has no built-in equivalent (`levenshtein` also allows substitutions), so this is the only
string comparison that runs in NumPy. It uses the bit-vector recurrence of Crochemore, Iliopoulos,
Pinzon and Reid (2001): the state has one bit per character of the shorter string, and after the
longer string is consumed, the number of zero bits is the LCS length.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Pairs are compared in batches of about this many characters to keep the arrays in CPU cache.
_BATCH_CHARACTERS = 1 << 16

# In all-pairs comparisons, characters beyond these prefix lengths are assumed to match.
_TEXT_PREFIX_LENGTH = 256
_PATTERN_PREFIX_LENGTH = 32
_BATCH_PAIRS = 1 << 14

# Letters for which the bitmask also records a third occurrence.
_FREQUENT_LETTERS = [ord(letter) - ord("a") for letter in "adeilmnorstu"]


def window_ratios(left: pd.Series, right: pd.Series) -> pd.Series:
    """Return the best ratio of the shorter string against sliding windows of the longer one.

    Partial windows at either end are included.
    """
    left_texts = left.to_numpy(object)
    right_texts = right.to_numpy(object)
    ratios = _compare(left_texts, right_texts, _sliding_window_ratios)
    same_length = _lengths(left_texts) == _lengths(right_texts)
    ratios[same_length] = np.maximum(
        ratios[same_length],
        _compare(
            right_texts[same_length], left_texts[same_length], _sliding_window_ratios
        ),
    )
    return pd.Series(ratios)


def word_set_ratios(left: pd.Series, right: pd.Series) -> pd.Series:
    """Return the token set ratio for each pair of strings.

    This is the best pairwise ratio among the shared words alone and the shared words followed by
    each side's remaining words. Both inputs must be strings of sorted, distinct words.
    """
    num_pairs = len(left)
    word_lists = pc.split_pattern(
        pa.array(np.concatenate([left, right]), pa.large_string()), " "
    )
    words = word_lists.flatten()
    text_indices = word_lists.value_parent_indices().to_numpy()
    pair_word_keys = (
        text_indices % max(num_pairs, 1) << 32
        | words.dictionary_encode().indices.to_numpy()
    )
    is_shared = pd.Index(pair_word_keys).duplicated(keep=False)
    shared_first = words.take(np.argsort(2 * text_indices - is_shared, kind="stable"))
    reordered = pa.ListArray.from_arrays(word_lists.offsets, shared_first)
    texts = pc.binary_join(reordered, pa.scalar(" ", pa.large_string()))
    left_texts, right_texts = texts.to_numpy(zero_copy_only=False).reshape(2, num_pairs)
    lengths_with_space = is_shared * (pc.utf8_length(words).to_numpy() + 1)
    shared_lengths = np.maximum(
        np.bincount(text_indices, lengths_with_space)[:num_pairs] - 1, 0
    )
    min_lengths = np.minimum(_lengths(left_texts), _lengths(right_texts))
    shared_ratios = 200.0 * shared_lengths / np.maximum(shared_lengths + min_lengths, 1)
    return pd.Series(
        np.maximum(shared_ratios, _compare(left_texts, right_texts, _full_text_ratios))
    )


def listed_word_set_ratios(lists: pa.Array, others: pa.Array) -> pa.Array:
    """Compute `word_set_ratios` between each string in a row's list and its value in `others`.

    Null list elements are treated as empty strings.
    """
    arrays = lists.flatten().fill_null(""), others.take(lists.value_parent_indices())
    ratios = word_set_ratios(*(array.to_pandas() for array in arrays))
    return pa.ListArray.from_arrays(
        pc.subtract(lists.offsets, lists.offsets[0]), ratios.to_numpy()
    )


def letter_tallies(texts: pd.Series) -> pd.Series:
    """Encode each string as a 64-bit mask of the first two or three occurrences of letters a-z."""
    values = texts.to_numpy(object)
    rows = np.repeat(np.arange(len(values)), _lengths(values))
    # With unsigned wraparound, every character outside a-z maps to column 26.
    letters = np.minimum(_code_points(values) - ord("a"), 26)
    counts = np.bincount(27 * rows + letters, minlength=27 * len(values)).reshape(
        -1, 27
    )
    bits = np.hstack(
        [counts[:, :26] > 0, counts[:, :26] > 1, counts[:, _FREQUENT_LETTERS] > 2]
    )
    return pd.Series(np.packbits(bits.ravel()).view(np.int64))


def prefix_lcs_lengths(texts: Sequence[str], patterns: Sequence[str]) -> np.ndarray:
    """Return the matrix of LCS lengths between every text prefix and every pattern prefix."""
    prefixes = [pattern[:_PATTERN_PREFIX_LENGTH] for pattern in patterns]
    alphabet, char_indices = np.unique(_code_points(prefixes), return_inverse=True)
    columns = np.repeat(np.arange(len(prefixes)), widths := _lengths(prefixes))
    positions = np.arange(len(char_indices)) - (np.cumsum(widths) - widths)[columns]
    mask_table = np.zeros((len(alphabet) + 1, len(prefixes)), np.uint32)
    np.add.at(mask_table, (char_indices, columns), (1 << positions).astype(np.uint32))
    char_to_index = {
        chr(code_point): index for index, code_point in enumerate(alphabet.tolist())
    }
    encoded = [
        [
            char_to_index[char]
            for char in text[:_TEXT_PREFIX_LENGTH]
            if char in char_to_index
        ]
        for text in texts
    ]
    lcs_lengths = np.zeros((len(texts), len(prefixes)), np.uint8)
    order = np.argsort(_lengths(encoded))
    batch_size = _BATCH_PAIRS // max(len(prefixes), 1) + 1
    for rows in np.split(order, range(batch_size, len(order), batch_size)):
        state = ~np.zeros((len(rows), len(prefixes)), np.uint32)
        for mask_indices in zip_longest(
            *(encoded[row] for row in rows), fillvalue=len(alphabet)
        ):
            state = _advance_lcs_state(state, mask_table.take(mask_indices, axis=0))
        lcs_lengths[rows] = np.bitwise_count(~state)
    return lcs_lengths


def lcs_upper_bound(
    prefix_lcs: np.ndarray, text_lengths: np.ndarray | int, pattern_lengths: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the LCS length of the full strings, given `prefix_lcs_lengths`."""
    suffix_lengths = np.maximum(text_lengths - _TEXT_PREFIX_LENGTH, 0), np.maximum(
        pattern_lengths - _PATTERN_PREFIX_LENGTH, 0
    )
    return np.minimum(
        prefix_lcs + sum(suffix_lengths), np.minimum(text_lengths, pattern_lengths)
    )


def _compare(left: np.ndarray, right: np.ndarray, kernel: Callable) -> np.ndarray:
    """Apply `kernel` to batches of pairs, grouped by the length of the shorter string."""
    swap = _lengths(left) > _lengths(right)
    patterns = np.where(swap, right, left)
    texts = np.where(swap, left, right)
    widths = _lengths(patterns)
    lengths = _lengths(texts)
    ratios = np.zeros(len(texts))
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        batch_ids = np.cumsum(lengths[rows]) // _BATCH_CHARACTERS
        for batch in np.split(rows, np.flatnonzero(np.diff(batch_ids)) + 1):
            masks = _position_masks(patterns[batch], texts[batch], width)
            ratios[batch] = kernel(masks, lengths[batch], width)
    return ratios


def _full_text_ratios(masks: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    order = np.argsort(lengths)
    starts = (np.cumsum(lengths) - lengths)[order]
    state = ~np.zeros(len(lengths), masks.dtype)
    finished_counts = np.searchsorted(
        lengths[order], np.arange(lengths.max()), side="right"
    )
    for step, first_active in enumerate(finished_counts.tolist()):
        state[first_active:] = _advance_lcs_state(
            state[first_active:], masks[starts[first_active:] + step]
        )
    return 200.0 * _count_zero_bits(state)[np.argsort(order)] / (width + lengths)


def _sliding_window_ratios(
    masks: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    # Concatenate the texts with zero padding so every window is a slice of one array.
    padding = width - 1
    window_counts = lengths + padding
    starts = np.cumsum(window_counts) - window_counts
    num_windows = window_counts.sum()
    padded = np.zeros(num_windows + padding, masks.dtype)
    padded[
        np.arange(len(masks))
        + np.repeat(padding * np.arange(1, len(lengths) + 1), lengths)
    ] = masks
    state = ~np.zeros(num_windows, masks.dtype)
    for step in range(width):
        state = _advance_lcs_state(state, padded[step : step + num_windows])
    offsets = np.arange(num_windows) - np.repeat(starts, window_counts)
    window_lengths = np.minimum(
        np.minimum(offsets + 1, width),
        np.repeat(window_counts, window_counts) - offsets,
    )
    return np.maximum.reduceat(
        200.0 * _count_zero_bits(state) / (width + window_lengths), starts
    )


def _position_masks(patterns: np.ndarray, texts: np.ndarray, width: int) -> np.ndarray:
    """Return a bitmask for each text character, marking its positions in that row's pattern."""
    encoded = pa.array(patterns, pa.large_string()).dictionary_encode()
    unique_patterns = encoded.dictionary.tolist()
    pattern_indices = encoded.indices.to_numpy()
    alphabet, char_indices = np.unique(
        _code_points(unique_patterns), return_inverse=True
    )
    mask_dtype = np.uint32 if width <= 32 else np.uint64 if width <= 64 else object
    mask_table = np.zeros((len(unique_patterns), len(alphabet) + 1), mask_dtype)
    for position, column in enumerate(char_indices.reshape(-1, width).T):
        mask_table[np.arange(len(unique_patterns)), column + 1] |= 1 << position
    code_points = _code_points(texts)
    char_to_index = np.zeros(max(alphabet.max(), code_points.max()) + 1, np.int32)
    char_to_index[alphabet] = np.arange(1, len(alphabet) + 1)
    return mask_table[
        np.repeat(pattern_indices, _lengths(texts)), char_to_index[code_points]
    ]


def _advance_lcs_state(state: np.ndarray, masks: np.ndarray) -> np.ndarray:
    matched = state & masks
    return (state + matched) | (state - matched)


def _count_zero_bits(state: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~state).astype(np.float64)


def _code_points(texts: Iterable[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)


def _lengths(texts: np.ndarray) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))
