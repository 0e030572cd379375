"""Pack documents into training sequences by multiway differencing (Karmarkar and Karp, 1982).

Each task packs one bounded pool of documents at a time, so packing needs no shuffle.
"""

import itertools
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)

from touchline.llm import arrays
from touchline.llm.arrays import Columns
from touchline.llm.corpus import Corpus, split_into_blocks
from touchline.llm.token_ids import WordwiseEncoder, read_tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text per pool. Rounding up to whole sequences wastes half a sequence per pool on average.
POOL_BYTES = 4 << 20

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, "
    "doc_tokens long, sequence_id long, offset long"
)

Window = tuple[int, list[int]]


@dataclass(frozen=True)
class PackingConfig:
    """Sequences hold up to `capacity` tokens, and `end_id` is appended to every document.

    Windows of only three or four documents cannot be balanced exactly, so `filler_share` of the
    tokens to be packed are split into filler pieces of `filler_tokens`. Fillers come first from
    the remainders of documents that already exceed a sequence, then from the shortest documents.
    A share of 0 never splits a document that fits, at the cost of about two percent more padding.
    """

    capacity: int = 2048
    end_id: int = 1
    filler_share: float = 0.04
    filler_tokens: int = 32


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's
    `doc_tokens`, its token `ids` as little-endian 32-bit integers, `sequence_id` and `offset`.
    Every token belongs to exactly one piece. Sequence ids are unique but not consecutive. Null or
    empty text produces only the end id. The tokenizer is read on the driver, by default from the
    directory in the TOKENIZER_DIR environment variable. Ties between pieces of equal length are
    broken by document read order.

    Texts are not truncated. Rows with a null id are dropped, duplicate ids keep their maximum
    text, other columns are ignored, and empty input returns an empty result.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer = documents.sparkSession.sparkContext.broadcast(read_tokenizer(path))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordwiseEncoder(tokenizer.value)
        next_sequence_id = TaskContext.get().partitionId() << 32
        for pool in split_into_blocks(batches, size=POOL_BYTES):
            token_ids, counts = encoder.encode(pool["text"])
            token_ids = np.insert(token_ids, np.cumsum(counts), packing.end_id)
            counts = counts + 1
            pieces = _split_into_pieces(counts, packing)
            sequence_ids, offsets = _assign_to_sequences(
                pieces["length"], packing.capacity
            )
            columns = {
                "doc_id": pool["doc_id"].take(pieces["row"]),
                "start": pieces["start"],
                "length": pieces["length"],
                "ids": arrays.binary_array(
                    token_ids.astype("<u4", copy=False), pieces["length"]
                ),
                "doc_tokens": counts[pieces["row"]],
                "sequence_id": next_sequence_id + sequence_ids,
                "offset": offsets,
            }
            yield pa.record_batch(columns)
            next_sequence_id += int(sequence_ids.max()) + 1

    return Corpus.of(documents).texts.mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`.

    Each row has the token `ids`, `n_tokens` before padding, and the piece `offsets`. A sequence is
    padded to `capacity` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = expr(f"int(if(bit_count(n_tokens) = 1, n_tokens, {capacity}))")
    padded_ids = rpad(
        token_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))
    ).alias("ids")
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", padded_ids, "n_tokens", offsets)


def pack_windows(lengths: Sequence[int], capacity: int) -> list[Window]:
    """Pack items into balanced windows, adding windows until none exceeds `capacity`.

    Each retry adds enough windows to hold the overflow. The increment grows after several attempts,
    since items that pair badly can overflow many windows by a small amount.
    """
    num_windows = max(
        -(-sum(lengths) // capacity), sum(2 * length > capacity for length in lengths)
    )
    for attempt in itertools.count():
        windows = partition_by_differencing(lengths, num_windows)
        overflow = sum(max(total - capacity, 0) for total, _ in windows)
        if not overflow:
            return windows
        num_windows += max(-(-overflow // capacity), attempt // 4)


def partition_by_differencing(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Balance items across `num_windows`; return non-empty windows as (total length, item indices).

    Each item starts as its own partial partition. The two most unbalanced partitions are merged
    repeatedly, pairing the lightest window of one with the heaviest of the other, until one
    remains. A partition is a heap of its non-empty windows, so a merge pops only the paired ones.
    """
    queue = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapify(queue)
    while len(queue) > 1:
        _, tie_breaker, max_total, first = heappop(queue)
        _, _, other_max_total, second = heappop(queue)
        smaller, merged = sorted((first, second), key=len)
        overlap = range(len(smaller) + len(merged) - num_windows)
        ascending = [heappop(merged) for _ in overlap]
        descending = reversed([heappop(smaller) for _ in overlap])
        combined = [
            (left[0] + right[0], left[1] + right[1])
            for left, right in zip(ascending, descending)
        ]
        for window in combined + smaller:
            heappush(merged, window)
        max_total = max(max_total, other_max_total, *(total for total, _ in combined))
        min_total = merged[0][0] if len(merged) == num_windows else 0
        heappush(queue, (min_total - max_total, tie_breaker, max_total, merged))
    return queue[0][3] if queue else []


def _split_into_pieces(counts: np.ndarray, packing: PackingConfig) -> Columns:
    """Split each document, in token order, into full sequences and a remainder or its fillers."""
    full_counts, remainders = np.divmod(counts, packing.capacity)
    filler_order = np.lexsort([remainders, full_counts == 0])
    within_share = (
        np.cumsum(remainders[filler_order]) <= packing.filler_share * remainders.sum()
    )
    strides = np.full(len(counts), packing.capacity)
    strides[filler_order[within_share]] = min(packing.filler_tokens, packing.capacity)
    n_pieces = full_counts + -(-remainders // strides)
    rows = arrays.counts_to_segment_ids(n_pieces)
    piece_idx = arrays.concat_ranges(np.zeros_like(n_pieces), n_pieces)
    full_before = np.minimum(piece_idx, full_counts[rows])
    starts = full_before * packing.capacity + (piece_idx - full_before) * strides[rows]
    lengths = np.diff(
        arrays.counts_to_offsets(counts)[rows] + starts, append=counts.sum()
    )
    return {"row": rows, "start": starts, "length": lengths}


def _assign_to_sequences(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence id and its offset within that sequence."""
    partial_idx = np.flatnonzero(lengths < capacity)
    packed_windows = pack_windows(lengths[partial_idx].tolist(), capacity)
    windows = [partial_idx[sorted(items)] for _, items in packed_windows]
    windows += list(np.flatnonzero(lengths == capacity)[:, None])
    piece_idx = np.concatenate(windows)
    sizes = np.array([len(window) for window in windows])
    prefix_sums = arrays.counts_to_offsets(lengths[piece_idx])
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    sequence_ids[piece_idx] = arrays.counts_to_segment_ids(sizes)
    offsets[piece_idx] = prefix_sums[:-1] - np.repeat(
        prefix_sums[arrays.counts_to_offsets(sizes)[:-1]], sizes
    )
    return sequence_ids, offsets
