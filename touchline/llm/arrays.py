"""NumPy helpers for ragged arrays, stored as flat values with one contiguous segment per row."""

import numpy as np
import pyarrow as pa

Columns = dict[str, np.ndarray]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with a bijective mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of integers."""
    return mix_hash(mix_hash(first) + second.astype(np.uint64))


def tag_with_index(hashes: np.ndarray) -> np.ndarray:
    """Store each hash's index in its low 32 bits, so that a minimum also gives the argmin."""
    return (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)


def extract_tagged_index(tagged: np.ndarray) -> np.ndarray:
    return (tagged & _LOW_32_BITS_MASK).astype(np.int64)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of integers below 2**32, several times faster than NumPy's."""
    return extract_tagged_index(np.sort(tag_with_index(values.astype(np.uint64) << 32)))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[runs(sorted_values)[0]]


def select(columns: Columns, rows: np.ndarray) -> Columns:
    return {name: column[rows] for name, column in columns.items()}


def concatenate(parts: list[Columns]) -> Columns:
    """Concatenate the parts row-wise, using the columns of the first part."""
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def coverage_counts(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open intervals that cover each position below `size`."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Return each struct's parent row index, then one array per field. Null lists are empty."""
    rows = counts_to_segment_ids(lists.value_lengths().fill_null(0).to_numpy())
    return [rows, *(field.to_numpy() for field in lists.flatten().flatten())]


def binary_array(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Pack each segment as binary, which Spark transfers much faster than numeric arrays."""
    offsets = pa.array(counts_to_offsets(counts) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def raw_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return a string or binary column's concatenated bytes and row offsets. Nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return b"", np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        data[bounds[0] : bounds[-1]].to_pybytes() if data else b""
    ), bounds - bounds[0]


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column created by `binary_array` into its values and counts."""
    data, offsets = raw_bytes(column)
    values = np.frombuffer(data, dtype)
    return values, np.diff(offsets) // values.itemsize
