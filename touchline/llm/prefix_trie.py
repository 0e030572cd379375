"""Build a trie of shared conversation prefixes using vertical bitmaps (Zaki, 2000).

Using this trie for sequence packing in training, or for prefix caching in serving, processes each
shared prefix only once. Conversations are partitioned into *shards* of consecutive ids, so a
frequent opening turn cannot skew a task:

1. Each shard builds an inverted index from (position, turn) to a bitset of conversations. A
   depth-first traversal intersects each node's bitset with these postings to find its children,
   their sizes and the conversations that end there.
2. Nodes are aggregated across shards by path hash, and the totals are joined back.
3. A node is *owned* by the shard with its smallest conversation id. Each shard computes partial
   subtree sums over the nodes it owns, and these are aggregated as well.

The number of shuffles does not depend on the depth, and texts are shuffled only as hashes.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    lit,
    octet_length,
    shiftright,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.functions.text import text_or_default
from touchline.llm import arrays
from touchline.llm.corpus import map_partitioned_shards
from touchline.operators.joins import lookup_join, split_by_candidate_keys
from touchline.sources.scratch import materialize

# Each shard spans 2**SHARD_BITS ids, which is also the length of its bitsets.
SHARD_BITS = 9

_HASH_BYTES = 16
_ROW_BATCH_SIZE = 4096

# A shard's nodes are numbered in preorder, so a node's subtree is the range [`place`, `end`).
_LOCAL_NODE_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "place", "parent", "end", "depth"], pa.int64())
    | dict.fromkeys(["first", "members", "tokens"], pa.int64())
    | {"path": pa.binary(), "ended": pa.list_(pa.int64())}
)
_NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs"]
_SUM_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with nodes keyed by `depth` and `conv_id`, the smallest id sharing that prefix.

    `nodes` also has `parent_conv_id` (null for the root), `n_convs`, `n_children`, and two subtree
    aggregates that include the node itself: `n_leaves` and `saved_tokens`, the sum of each node's
    turn tokens times (`n_convs` - 1). `end_lists` holds the conversations that end at each node as
    sorted, bounded-length `members` lists; ordering them by `shard` gives the full sorted list.
    """

    nodes: DataFrame
    end_lists: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_bits: int = SHARD_BITS,
) -> PrefixTrie:
    """Build a prefix trie from rows of `conv_id`, `turn`, `role` and `text`.

    Two turns are equal if their role and full text match, compared by a 128-bit hash. Turns are
    ordered by `turn` (nulls first), then role, then text; duplicate rows count as repeated turns.
    A null role or text is treated as empty. Ids in `conversations` are included even if they have
    no turns. `tokens` is the cost of a turn and defaults to its text's byte length. Rows with a
    null `conv_id` are dropped and other columns are ignored. With no conversations, the trie has
    no nodes, not even a root.
    """
    hashed_turns = _steps(turns, octet_length("text") if tokens is None else tokens)
    if conversations is not None:
        conv_ids = conversations.select(col("conv_id").cast("long")).dropna()
        hashed_turns = hashed_turns.unionByName(conv_ids, allowMissingColumns=True)
    sharded_turns = hashed_turns.withColumn(
        "shard", shiftright("conv_id", shard_bits)
    ).repartition("shard")
    sort_cols = ["conv_id", "turn", "tie_break"]
    local_nodes = materialize(
        map_partitioned_shards(
            sharded_turns,
            _build_shard_trie,
            from_arrow_schema(_LOCAL_NODE_SCHEMA),
            sort_cols,
        )
    )
    totals = local_nodes.groupBy("path").agg(
        F.min("first").alias("conv_id"),
        F.sum("members").alias("n_convs"),
        bool_and(size("ended") == col("members")).alias("is_leaf"),
    )
    nodes_with_totals = materialize(
        lookup_join(local_nodes, totals, "path").drop("path")
    )
    schema = ", ".join(f"{name} long" for name in (*_NODE_COLUMNS, *_SUM_COLUMNS))
    sharded_nodes = nodes_with_totals.drop("ended").repartition("shard")
    partial_sums = map_partitioned_shards(
        sharded_nodes, _compute_partial_sums, schema, ["place"]
    )
    terminal_nodes = nodes_with_totals.where("size(ended) > 0")
    return PrefixTrie(
        nodes=partial_sums.groupBy(*_NODE_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        ),
        end_lists=terminal_nodes.selectExpr(
            "conv_id", "depth", "shard", "ended AS members"
        ),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the hash of the sorted, comma-joined ids ending there.

    Partial SHA-256 digests cannot be merged, so each node's lists are hashed incrementally in order.
    """

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for node_key, node_rows in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256(next(node_rows)[2].encode())
            for _, _, members in node_rows:
                digest.update(f",{members}".encode())
            yield *node_key, digest.hexdigest()

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = compute_digests(batches)
        while batch_rows := list(islice(rows, _ROW_BATCH_SIZE)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), ["conv_id", "depth", "ends_sha256"]
            )

    end_digests = (
        trie.end_lists.repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "shard")
        .selectExpr(
            "conv_id", "depth", "array_join(CAST(members AS array<string>), ',') AS ids"
        )
        .mapInArrow(hash_partition, "conv_id long, depth long, ends_sha256 string")
    )
    joined = trie.nodes.join(end_digests, ["conv_id", "depth"], "left")
    return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _steps(turns: DataFrame, tokens: Column) -> DataFrame:
    """Hash each turn into `content`, keeping the text only where it may be needed to break ties."""
    normalized = turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        "turn",
        *(text_or_default(name).alias(name) for name in ("role", "text")),
        coalesce(tokens.cast("long"), lit(0)).alias("tokens"),
    )
    keyed = normalized.withColumn("slot", xxhash64("conv_id", "turn"))
    tied_turns, unique_turns = split_by_candidate_keys(
        keyed, keyed.groupBy("slot").count().where("count > 1"), "slot"
    )
    content = (
        f"substring(unhex(sha1(length(role) || ' ' || role || text)), 1, {_HASH_BYTES})"
    )
    select_exprs = "conv_id", "turn", "tokens", f"{content} AS content"
    return tied_turns.selectExpr(
        *select_exprs, "struct(role, text) AS tie_break"
    ).unionByName(unique_turns.selectExpr(*select_exprs), allowMissingColumns=True)


def _build_shard_trie(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """Build the trie for one shard. Bit `n` of a bitset represents the shard's `n`-th smallest id."""
    conv_ids = arrays.distinct(shard["conv_id"].to_numpy())
    turns = shard.select(["conv_id", "content", "tokens"]).drop_null()
    bounds = np.append(
        np.searchsorted(turns["conv_id"].to_numpy(), conv_ids), len(turns)
    ).tolist()
    turn_hashes, tokens, conv_ids = (
        turns["content"].to_pylist(),
        turns["tokens"].to_pylist(),
        conv_ids.tolist(),
    )
    postings = defaultdict(int)
    convs_by_length = defaultdict(int)
    for bit, (start, end) in enumerate(zip(bounds, bounds[1:])):
        convs_by_length[end - start] |= 1 << bit
        for posting_key in enumerate(turn_hashes[start:end]):
            postings[posting_key] |= 1 << bit

    nodes = []
    stack = [((1 << len(conv_ids)) - 1, 0, 0, b"", 0)]
    while stack:
        members, depth, parent, path, cost = stack.pop()
        ended = members & convs_by_length.get(depth, 0)
        remaining = members ^ ended
        while remaining:
            turn_idx = bounds[_lowest_set_bit(remaining)] + depth
            child = members & postings[depth, turn_hashes[turn_idx]]
            child_path = hashlib.blake2b(
                path + turn_hashes[turn_idx], digest_size=_HASH_BYTES
            ).digest()
            stack.append((child, depth + 1, len(nodes), child_path, tokens[turn_idx]))
            remaining ^= child
        min_id = conv_ids[_lowest_set_bit(members)]
        ended_ids = [conv_ids[bit] for bit in _iter_set_bits(ended)]
        nodes.append(
            (parent, depth, min_id, members.bit_count(), cost, path, ended_ids)
        )

    parents, *columns = map(list, zip(*nodes))
    subtree_ends = list(range(1, len(nodes) + 1))
    for node_idx in reversed(range(len(nodes))):
        subtree_ends[parents[node_idx]] = max(
            subtree_ends[parents[node_idx]], subtree_ends[node_idx]
        )
    index_columns = (
        pa.repeat(shard["shard"][0], len(nodes)),
        np.arange(len(nodes)),
        parents,
        subtree_ends,
    )
    yield pa.record_batch([*index_columns, *columns], schema=_LOCAL_NODE_SCHEMA)


def _compute_partial_sums(shard: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compute partial sums for each node in a shard, counting only the nodes that the shard owns."""
    nodes = {name: shard[name].to_numpy() for name in shard.column_names}
    is_owned = nodes["first"] == nodes["conv_id"]
    is_root = nodes["depth"] == 0

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = arrays.counts_to_offsets(values * is_owned)
        return prefix_sums[nodes["end"]] - prefix_sums[:-1]

    yield pa.record_batch(
        {
            "conv_id": nodes["conv_id"],
            "depth": nodes["depth"],
            "parent_conv_id": pa.array(nodes["conv_id"][nodes["parent"]], mask=is_root),
            "n_convs": nodes["n_convs"],
            "n_children": np.bincount(
                nodes["parent"][is_owned & ~is_root], minlength=len(shard)
            ),
            "n_leaves": sum_subtrees(nodes["is_leaf"]),
            "saved_tokens": sum_subtrees((nodes["n_convs"] - 1) * nodes["tokens"]),
        }
    )


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_set_bit(bitset)
        bitset &= bitset - 1
