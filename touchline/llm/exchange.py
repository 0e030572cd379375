"""Request-response shuffle that gives each document block corpus-wide data on its hashed keys.

There are several keys per word, and most occur once. As Spark rows they would be many times larger
than the text, so requests and responses are shuffled as packed arrays:

1. Each block sends a *request* per distinct key and saves state recording where its keys occur.
2. The shard that owns a key sends a *response*, unless the key occurs only once in the corpus.
3. Each block *finalizes* its output from its saved state and the responses.

Keys are deduplicated per block, so a key found in every document costs one entry per block.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from touchline.llm import arrays
from touchline.llm.arrays import Columns, binary_array, runs, select
from touchline.llm.corpus import Corpus, split_into_blocks

REQUEST_BLOCK_BYTES = 4 << 20

Layout = Mapping[str, type]


def exchange(
    corpus: Corpus,
    build_requests: Callable[[pa.RecordBatch], tuple[Columns, Columns]],
    request_layout: Layout,
    respond: Callable[[Columns], Columns],
    response_layout: Layout,
    finalize: Callable[[Columns, Columns], dict],
    schema: str,
) -> DataFrame:
    """Run the request, response and finalize steps. The layouts map array names to dtypes.

    `build_requests` returns a block's requests, including a hashed `key` and its `count`, and its
    state. `respond` receives all requests for a shard's duplicate keys, each tagged with its
    `block`, and must set the destination `block` of each response. `finalize` turns a block's state
    and responses into rows of `schema`.
    """
    num_shards = corpus.shards

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_idx, block in enumerate(
            split_into_blocks(batches, size=REQUEST_BLOCK_BYTES)
        ):
            block_id = TaskContext.get().partitionId() << 32 | block_idx
            requests, state = build_requests(block)
            shard_ids = requests["key"] % num_shards
            order = arrays.stable_argsort(shard_ids)
            starts, counts = runs(shard_ids[order])
            yield _pack_messages(
                shard_ids[order[starts]],
                block_id,
                select(requests, order),
                counts,
                request_layout,
            )
            yield _pack_state_message(
                hash((block_id,)) % num_shards,
                block_id,
                _serialize_state(state),
                request_layout,
            )

    def emit_responses(messages: pa.Table) -> Iterator[pa.RecordBatch]:
        for row in messages.select(["block", "notes"]).drop_null().to_pylist():
            yield _pack_state_message(0, row["block"], row["notes"], response_layout)
        responses = respond(_unpack_duplicate_key_requests(messages, request_layout))
        responses = select(responses, np.argsort(responses["block"]))
        starts, counts = runs(responses["block"])
        yield _pack_messages(
            0, responses["block"][starts], responses, counts, response_layout
        )

    def finalize_block(messages: pa.Table) -> pa.Table:
        (state,) = messages["notes"].drop_null().to_pylist()
        return pa.table(
            finalize(
                dict(np.load(io.BytesIO(state))),
                _unpack_messages(messages, response_layout),
            )
        )

    requests_df = corpus.texts.mapInArrow(
        emit_requests, _message_schema(request_layout)
    )
    responses_df = corpus.map_shards(
        requests_df, emit_responses, _message_schema(response_layout)
    )
    return responses_df.groupBy("block").applyInArrow(finalize_block, schema)


def find_duplicate_keys(
    corpus: Corpus,
    extract: Callable[[pa.RecordBatch], Columns],
    payload: Layout,
    finalize: Callable[[Columns], dict],
    schema: str,
) -> DataFrame:
    """Find all occurrences of keys that appear more than once in the corpus.

    `extract` returns a block's occurrences as `key`, `doc_id`, `position` and `payload` columns.
    `finalize` receives one block's occurrences of keys duplicated anywhere in the corpus, each with
    the key's total `count` and its first occurrence (`first_doc_id`, `first_position`).
    """
    base_layout = {
        "key": np.uint64,
        "doc_id": np.int64,
        "position": np.int32,
        **payload,
    }
    stats_layout = {
        "count": np.int64,
        "first_doc_id": np.int64,
        "first_position": np.int32,
    }

    def build_requests(block: pa.RecordBatch) -> tuple[Columns, Columns]:
        occurrences = extract(block)
        occurrences["count"] = np.ones(len(occurrences["key"]), np.int64)
        duplicates, rows, is_first = _find_duplicates(occurrences)
        occurrences["count"][rows] = np.where(is_first, duplicates["count"], 0)
        return select(occurrences, occurrences["count"] > 0), select(
            duplicates, ~is_first
        )

    def merge_responses(duplicates: Columns, responses: Columns) -> dict:
        responses = select(responses, np.argsort(responses["key"]))
        response_idx = np.searchsorted(responses["key"], duplicates["key"])
        duplicates |= {name: responses[name][response_idx] for name in stats_layout}
        return finalize(arrays.concatenate([duplicates, responses]))

    def respond(requests: Columns) -> Columns:
        return _find_duplicates(requests)[0]

    request_layout = base_layout | {"count": np.int32}
    return exchange(
        corpus,
        build_requests,
        request_layout,
        respond,
        base_layout | stats_layout,
        merge_responses,
        schema,
    )


def _find_duplicates(occurrences: Columns) -> tuple[Columns, np.ndarray, np.ndarray]:
    """Find rows whose key has a total count above one.

    Returns those rows with per-key statistics, their input indices and a first-occurrence mask.
    """
    order = np.argsort(occurrences["key"])
    starts, lengths = runs(occurrences["key"][order])
    counts = np.add.reduceat(occurrences["count"][order], starts, dtype=np.int64)
    rows = order[np.repeat(counts > 1, lengths)]
    rows = rows[
        np.lexsort([occurrences[name][rows] for name in ("position", "doc_id", "key")])
    ]
    starts, lengths = runs(occurrences["key"][rows])
    first_rows = np.repeat(rows[starts], lengths)
    duplicates = select(occurrences, rows) | {
        "count": np.repeat(counts[counts > 1], lengths),
        "first_doc_id": occurrences["doc_id"][first_rows],
        "first_position": occurrences["position"][first_rows],
    }
    return duplicates, rows, rows == first_rows


def _message_schema(layout: Layout) -> str:
    return ", ".join(
        ["shard int", "block long", "notes binary", *(f"{n} binary" for n in layout)]
    )


def _pack_messages(
    shard: np.ndarray | int,
    block: np.ndarray | int,
    columns: Columns,
    counts: np.ndarray,
    layout: Layout,
) -> pa.RecordBatch:
    """Pack `columns` into message rows, where row `i` holds the next `counts[i]` entries."""
    header = {
        "shard": np.full(len(counts), shard, np.int32),
        "block": np.full(len(counts), block, np.int64),
        "notes": pa.nulls(len(counts), pa.binary()),
    }
    packed = {
        name: binary_array(columns[name].astype(layout[name]), counts)
        for name in layout
    }
    return pa.record_batch(header | packed)


def _pack_state_message(
    shard: int, block: int, state: bytes, layout: Layout
) -> pa.RecordBatch:
    header = {
        "shard": pa.array([shard], pa.int32()),
        "block": [block],
        "notes": [state],
    }
    return pa.record_batch(header | {name: [b""] for name in layout})


def _unpack_messages(messages: pa.Table | pa.RecordBatch, layout: Layout) -> Columns:
    columns = {}
    for name, dtype in layout.items():
        columns[name], counts = arrays.from_binary(messages[name], dtype)
    return columns | {"block": np.repeat(messages["block"].to_numpy(), counts)}


def _unpack_duplicate_key_requests(messages: pa.Table, layout: Layout) -> Columns:
    """Unpack messages in small batches, keeping only the requests for duplicate keys."""
    keys = np.concatenate(
        [np.frombuffer(blob.as_buffer(), np.uint64) for blob in messages["key"]]
    )
    keys.sort()
    duplicate_keys = pd.Index(arrays.distinct(keys[1:][keys[1:] == keys[:-1]]))
    parts = (
        _unpack_messages(batch, layout)
        for batch in split_into_blocks(messages.to_batches(), "key")
    )
    return arrays.concatenate(
        [
            select(p, (p["count"] > 1) | (duplicate_keys.get_indexer(p["key"]) >= 0))
            for p in parts
        ]
    )


def _serialize_state(state: Columns) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **state)
    return buffer.getvalue()
