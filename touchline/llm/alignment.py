"""Align the tokens that two tokenizers, A and B, produce for the same texts.

Two tokens are *linked* if their byte ranges overlap. A *group* is a connected component of these
links: the tokens between two consecutive boundaries shared by both tokenizers. Groups allow a
model's losses or logits to be transferred between tokenizations, and corpus-wide link counts map
one vocabulary to the other.

Groups are found by pointer jumping (Wyllie, 1979). Every token points to the rightmost token that
overlaps it, and doubling these pointers resolves each token to the last one in its group.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline

from touchline.llm import arrays
from touchline.llm.corpus import split_into_blocks, document_texts, map_blocks, share
from touchline.llm.token_ids import (
    Encoder,
    PieceEncoder,
    WordwiseEncoder,
    read_piece_model,
    read_tokenizer,
)
from touchline.session import scoped_settings
from touchline.sources.scratch import materialize

DEFAULT_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Maximum number of most frequent id pairs to broadcast, at 17 bytes each.
MAX_COMMON_PAIRS = 1 << 20

_SIDES = ("a", "b")
_ALIGNMENT_SCHEMA = (
    "doc_id long, a_ids binary, a_closes binary, b_ids binary, b_closes binary"
)

# Keep blocks small: tokens and links take several 64-bit integers per byte of text.
_BLOCK_BYTES = 1 << 17
_PAIR_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class Alignment:
    """Aligned documents, with the byte length of every token in each side's vocabulary.

    A row has a `doc_id` and four packed arrays: `a_ids` and `b_ids`, in the smallest unsigned dtype
    that fits the vocabulary, and `a_closes` and `b_closes`, which flag each group's last token.
    """

    documents: DataFrame
    token_bytes: Broadcast

    def map(self, kernel: Callable[..., dict], schema: str) -> DataFrame:
        """Apply `kernel` to the document ids and both sides' tokens, one block at a time."""
        lengths = self.token_bytes

        def apply_kernel(block: pa.RecordBatch) -> dict:
            sides = (
                _Tokens.unpack(block, *side) for side in zip(_SIDES, lengths.value)
            )
            return kernel(block["doc_id"], *sides)

        return map_blocks(self.documents, apply_kernel, schema, "a_ids", _BLOCK_BYTES)


class _Tokens(NamedTuple):
    """One side's tokens for a block of texts. Byte offsets in `ends` accumulate across texts."""

    ids: np.ndarray
    counts: np.ndarray
    ends: np.ndarray
    closes: np.ndarray

    @classmethod
    def unpack(
        cls, block: pa.RecordBatch, side: str, token_bytes: np.ndarray
    ) -> "_Tokens":
        packed, counts = arrays.from_binary(
            block[f"{side}_ids"], _token_id_dtype(token_bytes)
        )
        is_group_end, _ = arrays.from_binary(block[f"{side}_closes"], np.bool_)
        ids = packed.astype(np.int64)
        return cls(ids, counts, np.cumsum(token_bytes[ids]), is_group_end)


def align_documents(
    documents: DataFrame, a_path: str | None = None, b_path: str | None = None
) -> Alignment:
    """Encode each full text, prefixed with a space, using both tokenizers and label the groups.

    Each path points to a byte-level BPE tokenizer (`.json`) or a SentencePiece model and is read on
    the driver; the defaults are loaded from TOKENIZER_DIR. Special-token strings are treated as
    plain text. A text has no tokens if it is null or empty, or if either side's tokens do not
    round-trip to its bytes.

    Rows with a null id are dropped, duplicate ids keep their maximum text, other columns are
    ignored, and empty input produces an empty alignment.
    """
    paths = zip((a_path, b_path), DEFAULT_TOKENIZERS)
    factories = [
        _encoder_factory(path or f"{os.environ['TOKENIZER_DIR']}/{default}")
        for path, default in paths
    ]
    spark = documents.sparkSession
    factories_bc = share(spark, factories)

    def align_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = None
        for block in split_into_blocks(batches):
            encoders = encoders or [factory() for factory in factories_bc.value]
            yield pa.record_batch(_align_block(block, encoders))

    # The default codec has no entropy coder and would barely compress the ids.
    with scoped_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        aligned = materialize(
            document_texts(documents).mapInArrow(align_partition, _ALIGNMENT_SCHEMA)
        )
    return Alignment(
        aligned, share(spark, [factory().token_bytes for factory in factories])
    )


def terminal_tokens(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label both sides' tokens, given as end byte offsets, with their group's last A token.

    The rightmost token that overlaps a token is the one containing its last byte. Following two
    such pointers maps A back to A, with fixed points only at the end of a group. A group of n
    tokens takes log2(n) doublings.
    """
    a_to_b = _token_indices_at(b_ends, a_ends - 1)
    b_to_a = _token_indices_at(a_ends, b_ends - 1)
    successors = b_to_a[a_to_b]
    active = np.flatnonzero(successors[successors] != successors)
    while len(active):
        successors[active] = doubled = successors[successors[active]]
        active = active[successors[doubled] != doubled]
    return successors, successors[b_to_a]


def format_token_groups(alignment: Alignment) -> DataFrame:
    """Return one row per group: `doc_id`, the `group` index, `a_ids`, `b_ids`, and its range from
    `start_byte` to `end_byte` in the text, including the leading space."""

    def explode_groups(doc_ids: pa.Array, a: _Tokens, b: _Tokens) -> dict:
        counts = _sum_per_text(a.closes, a.counts)
        boundaries = np.append(0, a.ends[a.closes])
        rows = arrays.counts_to_segment_ids(counts)
        doc_starts = boundaries[arrays.counts_to_offsets(counts)[rows]]
        return {
            "doc_id": doc_ids.take(rows),
            "group": arrays.concat_ranges(np.zeros_like(counts), counts),
            "a_ids": arrays.list_array(
                a.ids, np.diff(np.flatnonzero(a.closes), prepend=-1)
            ),
            "b_ids": arrays.list_array(
                b.ids, np.diff(np.flatnonzero(b.closes), prepend=-1)
            ),
            "start_byte": boundaries[:-1] - doc_starts,
            "end_byte": boundaries[1:] - doc_starts,
        }

    offset_fields = "start_byte long, end_byte long"
    schema = f"doc_id long, group long, a_ids array<long>, b_ids array<long>, {offset_fields}"
    return alignment.map(explode_groups, schema)


def group_listings(alignment: Alignment) -> DataFrame:
    """Return `n_a`, `n_b`, `n_groups` and a `groups` string like `7,8|41;9|42,43` per document."""
    vocab_size = max(map(len, alignment.token_bytes.value))
    # Preformat each id with all four trailing delimiters: in a list, before B, before A, or none.
    id_strings = pa.array(
        [
            f"{token_id}{sep}"
            for sep in (",", "|", ";", "")
            for token_id in range(vocab_size)
        ]
    )
    id_strings_bc = share(alignment.documents.sparkSession, id_strings)

    def serialize_groups(doc_ids: pa.Array, a: _Tokens, b: _Tokens) -> dict:
        sizes = [np.diff(np.flatnonzero(side.closes), prepend=-1) for side in (a, b)]
        is_b = np.repeat(
            np.tile([False, True], len(sizes[0])), np.column_stack(sizes).ravel()
        )
        indices = np.empty(len(is_b), np.int64)
        indices[np.flatnonzero(~is_b)] = a.ids + vocab_size * a.closes
        indices[np.flatnonzero(is_b)] = b.ids + 2 * vocab_size * b.closes
        counts = a.counts + b.counts
        indices[np.cumsum(counts[counts > 0]) - 1] += vocab_size
        return {
            "doc_id": doc_ids,
            "n_a": a.counts,
            "n_b": b.counts,
            "n_groups": _sum_per_text(a.closes, a.counts),
            "groups": _concat_string_groups(id_strings_bc.value.take(indices), counts),
        }

    return alignment.map(
        serialize_groups,
        "doc_id long, n_a long, n_b long, n_groups long, groups string",
    )


def count_links(alignment: Alignment) -> DataFrame:
    """Return the document frequency (`n_documents`) and `is_best` per linked (`a_id`, `b_id`) pair.

    `is_best` flags the most frequent pairs for each A id, including ties. Each task pre-aggregates
    its documents, and an A id has at most one row per id in B's vocabulary.
    """
    lengths = alignment.token_bytes

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for block in split_into_blocks(batches, "a_ids", _BLOCK_BYTES):
            sides = (
                _Tokens.unpack(block, *side) for side in zip(_SIDES, lengths.value)
            )
            buffer.append(_linked_pairs(*sides)["pair"])
            if sum(map(len, buffer)) > _PAIR_BATCH_SIZE:
                yield _tally(buffer)
                buffer = []
        if buffer:
            yield _tally(buffer)

    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return (
        alignment.documents.mapInArrow(count_pairs, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n_documents"))
        .selectExpr(
            "shiftright(pair, 32) AS a_id", "pair & 4294967295 AS b_id", "n_documents"
        )
        .withColumn("is_best", col("n_documents") == max_count)
    )


def score_links(
    alignment: Alignment, counts: DataFrame, max_broadcast_pairs: int = MAX_COMMON_PAIRS
) -> DataFrame:
    """Return each document's `n_links`, best links (`n_best`) and summed pair counts (`count_sum`).

    `counts` is the output of `count_links` for this or another corpus; missing pairs count as 0.
    The `max_broadcast_pairs` most frequent pairs are broadcast. The rest use a shuffle join, which
    has no hot keys because every broadcast pair is at least as frequent.
    """
    pair = "shiftleft(a_id, 32) | b_id AS pair"
    pair_counts = materialize(counts.selectExpr(pair, "n_documents", "is_best"))
    top = (
        pair_counts.orderBy(desc("n_documents"), "pair")
        .limit(max_broadcast_pairs)
        .toArrow()
    )
    pairs, *values = (column.to_numpy() for column in top.columns)
    lookup_bc = share(
        pair_counts.sparkSession,
        (pd.Index(pairs), *(np.append(column, 0) for column in values)),
    )

    def score_common_pairs(doc_ids: pa.Array, a: _Tokens, b: _Tokens) -> dict:
        index, n_documents, is_best = lookup_bc.value
        linked = _linked_pairs(a, b)
        positions = index.get_indexer(linked["pair"])
        links = linked["links"]
        sum_per_doc = partial(
            _sum_per_text, counts=np.bincount(linked["row"], minlength=len(doc_ids))
        )
        rare = [linked["pair"][positions < 0], links[positions < 0]]
        return {
            "doc_id": doc_ids,
            "n_links": sum_per_doc(links),
            "n_best": sum_per_doc(links * is_best[positions]),
            "count_sum": sum_per_doc(links * n_documents[positions]),
            "rare": arrays.list_array(
                pa.StructArray.from_arrays(rare, ["pair", "links"]),
                sum_per_doc(positions < 0),
            ),
        }

    score_fields = "doc_id long, n_links long, n_best long, count_sum long"
    schema = f"{score_fields}, rare array<struct<pair long, links long>>"
    common_scores = materialize(alignment.map(score_common_pairs, schema))
    rare_scores = (
        common_scores.select("doc_id", inline("rare"))
        .join(pair_counts, "pair")
        .selectExpr("doc_id", "0", "IF(is_best, links, 0)", "links * n_documents")
    )
    scores = common_scores.drop("rare").union(rare_scores)
    return scores.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in scores.columns[1:])
    )


def _encoder_factory(path: str) -> Callable[[], Encoder]:
    if path.endswith(".json"):
        return partial(WordwiseEncoder, read_tokenizer(path), plain_text=True)
    return partial(PieceEncoder, read_piece_model(path))


def _token_id_dtype(token_bytes: np.ndarray) -> np.dtype:
    return np.min_scalar_type(len(token_bytes) - 1)


def _align_block(block: pa.RecordBatch, encoders: list[Encoder]) -> dict:
    texts = block["text"].cast(pa.large_binary()).fill_null(b"")
    is_valid = pc.binary_length(texts).to_numpy() > 0
    texts = pc.binary_replace_slice(texts, 0, 0, " ")
    encoded = [encoder.encode(texts) for encoder in encoders]
    for encoder, (ids, counts) in zip(encoders, encoded):
        decoded = _concat_string_groups(encoder.spellings.take(ids), counts)
        is_valid &= pc.equal(decoded, texts).to_numpy(zero_copy_only=False)
    encoded = [
        (ids[np.repeat(is_valid, counts)], counts * is_valid) for ids, counts in encoded
    ]
    ends = (
        np.cumsum(encoder.token_bytes[ids])
        for encoder, (ids, _) in zip(encoders, encoded)
    )
    columns = {"doc_id": block["doc_id"]}
    terminals = terminal_tokens(*ends)
    for side, encoder, (ids, counts), labels in zip(
        _SIDES, encoders, encoded, terminals
    ):
        downcast_ids = ids.astype(_token_id_dtype(encoder.token_bytes))
        columns[f"{side}_ids"] = arrays.binary_array(downcast_ids, counts)
        columns[f"{side}_closes"] = arrays.binary_array(
            np.diff(labels, append=-1) != 0, counts
        )
    return columns


def _token_indices_at(ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the token containing each byte offset."""
    return arrays.counts_to_segment_ids(np.diff(ends, prepend=0))[offsets]


def _linked_pairs(a: _Tokens, b: _Tokens) -> arrays.Columns:
    """Count the `links` for each distinct id `pair` in each text, sorted by `row`.

    A link ends where its A token ends, or else where its B token ends inside a group.
    """
    inner = np.flatnonzero(~b.closes)
    b_bits = int(b.ids.max(initial=0)).bit_length()
    pair_bits = int(a.ids.max(initial=0)).bit_length() + b_bits
    key_prefixes = arrays.counts_to_segment_ids(a.counts) << pair_bits | a.ids << b_bits
    ended_by_a = key_prefixes | b.ids[_token_indices_at(b.ends, a.ends - 1)]
    ended_by_b = (
        key_prefixes[_token_indices_at(a.ends, b.ends[inner] - 1)] | b.ids[inner]
    )
    links = np.sort(np.concatenate([ended_by_a, ended_by_b]))
    starts, counts = arrays.runs(links)
    keys = links[starts]
    pairs = (keys & (1 << pair_bits) - 1) >> b_bits << 32 | keys & (1 << b_bits) - 1
    return {"row": keys >> pair_bits, "pair": pairs, "links": counts}


def _tally(pair_chunks: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.sort(np.concatenate(pair_chunks))
    starts, counts = arrays.runs(pairs)
    return pa.record_batch({"pair": pairs[starts], "n": counts})


def _sum_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.diff(arrays.counts_to_offsets(values)[arrays.counts_to_offsets(counts)])


def _concat_string_groups(parts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive groups of `counts` strings without copying the data.

    `parts` must be unsliced, such as the direct result of `take`.
    """
    _, offsets, data = parts.buffers()
    dtype = np.int64 if pa.types.is_large_binary(parts.type) else np.int32
    bounds = np.frombuffer(offsets, dtype, len(parts) + 1)[
        arrays.counts_to_offsets(counts)
    ]
    return pa.Array.from_buffers(
        parts.type, len(counts), [None, pa.py_buffer(bounds), data]
    )
