"""Exact Jaccard self-join on word shingles using prefix filtering (PPJoin+, Xiao et al., 2008).

Shingles are ordered by document frequency, rarest first. Two sets can only be similar if their
prefixes in that order intersect, so prefix shingles are the join key. The join applies length and
positional filters, plus an overlap bound from small parity bitmaps (Sandes, Teodoro and Melo,
2020). Each remaining candidate pair then goes through a suffix filter and one exact comparison.

Shingles that occur in exactly the same documents are adjacent in the order and are collapsed into
one weighted *run*. Shingles unique to one document cannot produce a match and are only counted.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    expr,
    first,
    greatest,
    inline,
    least,
    struct,
)

from touchline.llm import arrays
from touchline.llm.arrays import Columns
from touchline.llm.corpus import Corpus, balanced_slices, exclude_doc_ids
from touchline.llm.exchange import exchange
from touchline.llm.words import NON_SPACE, split_words
from touchline.operators.graph import connected_components
from touchline.operators.joins import lookup_join
from touchline.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75

_SUFFIX_PIVOTS = 3
_BITMAP_WORDS = 8
_RUN_BATCH_SIZE = 1 << 17
_REQUEST_LAYOUT = {"key": np.uint64, "holders": np.uint32, "count": np.uint32}
_RESPONSE_LAYOUT = {"holders": np.uint32, "run": np.int64, "weight": np.int32}
_SHINGLE_SET_SCHEMA = "doc_id long, size long, digest binary, " + ", ".join(
    f"{name} array<long>" for name in ("bitmap", "runs", "rests")
)


class SimilarityJoin(NamedTuple):
    """Join result. `links` (left_id, right_id, jaccard) pairs distinct sets, each identified by its
    lowest document id; `members` (doc_id, n_shingles, set_id) maps each document to its set.
    """

    links: DataFrame
    members: DataFrame


def similar_pairs(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> SimilarityJoin:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace. A text with fewer than `shingle_words` words forms one
    shingle; a null, empty or blank text has none and matches nothing. The number of links is
    quadratic in the size of a near-duplicate group; `find_similar_groups` avoids that cost.
    """
    min_jaccard = _as_fraction(threshold)
    doc_sets = _build_ordered_sets(documents, min_jaccard, shingle_words)
    sets = _deduplicate_sets(doc_sets)
    candidates = _cross_group_candidate_pairs(
        sets.withColumn("group", col("id")), min_jaccard
    )
    links = _verify(candidates, sets, min_jaccard).where("jaccard IS NOT NULL")
    return SimilarityJoin(
        links, _label_documents(doc_sets, sets.select("digest", "id"), "set_id")
    )


def find_similar_groups(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the lowest id in its component.

    These are the connected components of `similar_pairs`, but a large group needs only about one
    comparison per member: each set is first compared only with the leader (most central set) of
    each of its prefix shingles, and the full join then skips pairs that are already connected. A
    text without words forms a singleton component.

    Texts are not truncated. Rows with a null id are dropped, duplicate ids keep their maximum
    text, other columns are ignored, and empty input produces an empty result.
    """
    min_jaccard = _as_fraction(threshold)
    doc_sets = _build_ordered_sets(documents, min_jaccard, shingle_words)
    sets = _deduplicate_sets(doc_sets)
    leader_pairs = materialize(
        _verify(_leader_candidate_pairs(sets, min_jaccard), sets, min_jaccard)
    )
    grouped = materialize(
        _merge_connected_groups(sets.withColumn("group", col("id")), leader_pairs, "id")
    )
    candidates = _cross_group_candidate_pairs(grouped, min_jaccard).join(
        leader_pairs, ["left_id", "right_id"], "anti"
    )
    cross_group_pairs = _verify(candidates, grouped, min_jaccard, carry="group")
    components = _merge_connected_groups(
        grouped.select("digest", "group"), cross_group_pairs, "group"
    )
    return _label_documents(doc_sets, components, "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the lowest-id document of each `find_similar_groups` component, with all its columns."""
    groups = find_similar_groups(documents, threshold, shingle_words)
    return exclude_doc_ids(documents, groups.where("doc_id != component_id"))


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10_000)


def _meets_threshold(overlap, left_size, right_size, share: Fraction):
    """Check the overlap against Jaccard threshold `share` in integer math; also accepts Columns."""
    required = share.numerator * (left_size + right_size)
    return (share.numerator + share.denominator) * overlap >= required


def _build_ordered_sets(
    documents: DataFrame, share: Fraction, shingle_words: int
) -> DataFrame:
    """Build each document's `runs`, rarest first, and `rests`, the suffix sums of their weights."""
    build_requests = partial(_list_shingles, size=shingle_words)
    finalize = partial(_order_runs, share=share)
    corpus = Corpus.of(documents)
    return materialize(
        exchange(
            corpus,
            build_requests,
            _REQUEST_LAYOUT,
            _find_runs,
            _RESPONSE_LAYOUT,
            finalize,
            _SHINGLE_SET_SCHEMA,
        )
    )


def _list_shingles(block: pa.RecordBatch, size: int) -> tuple[Columns, Columns]:
    """List a block's distinct shingles, each with a block-local posting list id (`holders`)."""
    shingles, rows = split_words(block["text"], NON_SPACE).shingles(size)
    order = np.argsort(shingles)
    starts, lengths = arrays.runs(shingles[order])
    keys = shingles[order[starts]]
    postings = arrays.distinct(
        arrays.counts_to_segment_ids(lengths) << 32 | rows[order]
    )
    key_ids = postings >> 32
    rows = postings & 0xFFFFFFFF
    starts, counts = arrays.runs(key_ids)

    # A single-row posting list uses its row index as its id; multi-row lists are numbered after.
    list_ids = rows[starts]
    shared = np.flatnonzero(counts > 1)
    signatures = np.add.reduceat(arrays.mix_hash(np.arange(len(block)))[rows], starts)[
        shared
    ]
    _, unique_idx, signature_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    list_ids[shared], unique_idx = len(block) + signature_ids, shared[unique_idx]
    members = rows[arrays.concat_ranges(starts[unique_idx], counts[unique_idx])]

    digests = np.zeros((2, len(block)), np.uint64)
    np.add.at(digests[0], rows, keys[key_ids])
    np.add.at(digests[1], rows, arrays.mix_hash(keys)[key_ids])
    num_bits = 64 * _BITMAP_WORDS
    bit_positions = (
        num_bits * rows + (keys >> 32 & num_bits - 1).astype(np.int64)[key_ids]
    )
    block_state = {
        "bitmap": np.packbits(
            np.bincount(bit_positions, minlength=num_bits * len(block)) & 1
        ).view(np.int64),
        "doc_id": block["doc_id"].to_numpy(),
        "size": np.bincount(rows, minlength=len(block)),
        "digest": digests.T,
        "members": np.concatenate([np.arange(len(block)), members]),
        "member_counts": np.concatenate(
            [np.ones(len(block), np.int64), counts[unique_idx]]
        ),
    }
    requests = {"key": keys, "holders": list_ids, "count": counts}
    return arrays.select(requests, arrays.stable_argsort(list_ids)), block_state


def _find_runs(shared: Columns) -> Columns:
    """Assign each shared shingle a run id: log document frequency, then a hash of its postings."""
    shared = arrays.select(shared, np.argsort(shared["key"]))
    starts, lengths = arrays.runs(shared["key"])
    doc_freqs = np.add.reduceat(shared["count"], starts, dtype=np.int64)
    list_hashes = arrays.combine_hashes(shared["block"], shared["holders"])
    signatures = np.add.reduceat(list_hashes, starts)
    freq_buckets = np.minimum(4 * np.log2(doc_freqs), 127).astype(np.uint64)
    shared["run"] = np.repeat(freq_buckets << 56 | signatures >> 8, lengths)
    entries = arrays.combine_hashes(list_hashes, shared["run"])
    order = np.argsort(entries)
    starts, weights = arrays.runs(entries[order])
    return arrays.select(shared, order[starts]) | {"weight": weights}


def _order_runs(notes: Columns, found: Columns, share: Fraction) -> dict:
    """Sort each document's runs. A document sharing no prefix shingle cannot match and gets none."""
    found = arrays.select(found, np.lexsort([found["holders"], found["run"]]))
    starts, _ = arrays.runs(found["run"], found["holders"])
    list_ids = found["holders"][starts]
    sizes = notes["size"]
    list_lengths = notes["member_counts"][list_ids]
    member_starts = arrays.counts_to_offsets(notes["member_counts"])[list_ids]
    rows = notes["members"][arrays.concat_ranges(member_starts, list_lengths)]
    runs = np.repeat(found["run"][starts], list_lengths)
    weights = np.repeat(
        np.add.reduceat(found["weight"], starts, dtype=np.int64), list_lengths
    )

    shared_counts = np.bincount(rows, weights, len(sizes))
    keep_idx = np.flatnonzero(
        (share.denominator * shared_counts >= share.numerator * sizes)[rows]
    )
    keep_idx = keep_idx[arrays.stable_argsort(rows[keep_idx])]
    run_counts = np.bincount(rows[keep_idx], minlength=len(sizes))
    prefix_sums = arrays.counts_to_offsets(weights[keep_idx])
    suffix_sums = (
        np.repeat(prefix_sums[np.cumsum(run_counts)], run_counts) - prefix_sums[:-1]
    )
    return {
        "doc_id": notes["doc_id"],
        "size": sizes,
        "digest": arrays.binary_array(notes["digest"].ravel(), np.full(len(sizes), 2)),
        "bitmap": arrays.list_array(
            notes["bitmap"], np.full(len(sizes), _BITMAP_WORDS)
        ),
        "runs": arrays.list_array(runs[keep_idx], run_counts),
        "rests": arrays.list_array(suffix_sums, run_counts),
    }


def _deduplicate_sets(doc_sets: DataFrame) -> DataFrame:
    """Deduplicate the sets that may have a match, using the lowest document id as `id`."""
    first_values = (
        first(name).alias(name) for name in ("size", "bitmap", "runs", "rests")
    )
    by_digest = doc_sets.where("size(runs) > 0").groupBy("digest")
    return materialize(by_digest.agg(F.min("doc_id").alias("id"), *first_values))


def _prefixes(sets: DataFrame, share: Fraction) -> DataFrame:
    entries = inline(arrays_zip("runs", "rests")).alias("run", "rest")
    in_prefix = share.denominator * col("rest") >= share.numerator * col("size")
    return sets.select("*", entries).where(in_prefix).drop("digest", "runs", "rests")


def _passes_filters(share: Fraction) -> Column:
    """Build the length and positional filter predicate for two sets joined on a run."""
    sizes = col("size"), col("other_size")
    length_filter = share.denominator * least(*sizes) >= share.numerator * greatest(
        *sizes
    )
    return length_filter & _meets_threshold(least("rest", "other_rest"), *sizes, share)


def _passes_bitmap_filter(share: Fraction) -> Column:
    """Build the predicate that bounds the overlap of two sets using their parity bitmaps.

    Each shingle flips one bit, so every differing bit implies an unshared shingle. Shared shingles
    cancel out, so templated documents are still distinguished by the few fields that vary.
    """
    popcounts = (
        f"bit_count(bitmap[{n}] ^ other_bitmap[{n}])" for n in range(_BITMAP_WORDS)
    )
    max_overlap = expr(f"(size + other_size - ({' + '.join(popcounts)})) DIV 2")
    return _meets_threshold(max_overlap, col("size"), col("other_size"), share)


def _distinct_pairs(matches: DataFrame) -> DataFrame:
    ordered_ids = least("id", "other_id"), greatest("id", "other_id")
    return matches.select(*ordered_ids).toDF("left_id", "right_id").distinct()


def _leader_candidate_pairs(sets: DataFrame, share: Fraction) -> DataFrame:
    """Pair the sets sharing a prefix run with its leader, the set with the smallest fraction of
    its shingles before that run."""
    prefixes = _prefixes(sets, share)
    leader = F.min(struct(1 - col("rest") / col("size"), "id", "size", "rest"))
    leaders = (
        prefixes.groupBy("run")
        .agg(leader.alias("leader"))
        .select("run", "leader.id", "leader.size", "leader.rest")
        .toDF("run", "other_id", "other_size", "other_rest")
    )
    matches = lookup_join(prefixes, leaders, "run").where("id != other_id")
    return _distinct_pairs(matches.where(_passes_filters(share)))


def _cross_group_candidate_pairs(sets: DataFrame, share: Fraction) -> DataFrame:
    """Return all candidate pairs that differ in `group`, without generating within-group pairs.

    Each set probes only sets no larger than itself, so indexing a shorter prefix is enough. The
    join finds the other groups for a run first and only then expands them to their members.
    """
    prefixes = _prefixes(sets, share)
    indexed = (
        prefixes.where(_meets_threshold(col("rest"), col("size"), col("size"), share))
        .select("run", "group", "id", "size", "rest", "bitmap")
        .toDF(
            "run", "other_group", "other_id", "other_size", "other_rest", "other_bitmap"
        )
    )
    groups = indexed.groupBy("run", "other_group").agg(
        F.min("other_size").alias("least_size"), F.max("other_rest").alias("most_rest")
    )
    group_may_match = _meets_threshold(
        least("rest", "most_rest"), col("size"), col("least_size"), share
    )
    matches = (
        prefixes.join(groups, "run")
        .where(expr("`group` != other_group AND least_size <= size") & group_may_match)
        .join(indexed, ["run", "other_group"])
        .where(
            expr("other_size <= size")
            & _passes_filters(share)
            & _passes_bitmap_filter(share)
        )
    )
    return _distinct_pairs(matches)


def _verify(
    pairs: DataFrame, sets: DataFrame, share: Fraction, carry: str = "id"
) -> DataFrame:
    """Return both sides' `carry` column and each pair's `jaccard`, null if below the threshold."""
    for side in ("left", "right"):
        renamed = sets.drop("digest").withColumnsRenamed(
            {n: f"{side}_{n}" for n in sets.columns}
        )
        pairs = pairs.join(renamed, f"{side}_id")

    @arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        lengths = sum(
            side.field(1).value_lengths().to_numpy() for side in (left, right)
        )
        batches = (
            slice(*bounds) for bounds in balanced_slices(lengths, _RUN_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [
                _jaccard_similarities(left[batch], right[batch], share)
                for batch in batches
            ]
        )

    sides = (struct(f"{s}_size", f"{s}_runs", f"{s}_rests") for s in ("left", "right"))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    similarity = jaccard.asNondeterministic()(*sides).alias("jaccard")
    return pairs.select(f"left_{carry}", f"right_{carry}", similarity)


def _jaccard_similarities(
    left: pa.StructArray, right: pa.StructArray, share: Fraction
) -> pa.Array:
    """Compute the Jaccard similarity of each pair of sets, null if below the threshold.

    Each run is encoded as its pair index and its rank, so each side becomes one sorted array.
    """
    sizes, runs, suffix_sums = zip(left.flatten(), right.flatten())
    sizes = [side.to_numpy() for side in sizes]
    counts = [side.value_lengths().to_numpy() for side in runs]
    ranks, _ = pd.factorize(
        np.concatenate([side.flatten() for side in runs]), sort=True
    )
    keys, prefix_sums = [], []
    for count, rank, suffix_sum in zip(
        counts, np.split(ranks, [counts[0].sum()]), suffix_sums
    ):
        keys.append(arrays.counts_to_segment_ids(count) << 32 | rank)
        remaining = suffix_sum.flatten().to_numpy()
        next_remaining = np.roll(remaining, -1)
        next_remaining[np.cumsum(count) - 1] = 0
        prefix_sums.append(arrays.counts_to_offsets(remaining - next_remaining))

    # Suffix filter: the overlap between two pivots is at most the size of the smaller segment.
    starts = arrays.counts_to_offsets(counts[0])[:-1]
    num_segments = _SUFFIX_PIVOTS + 1
    pivots = keys[0][
        starts[:, None] + counts[0][:, None] * np.arange(num_segments) // num_segments
    ]
    pivots = np.column_stack([pivots, np.arange(1, len(starts) + 1) << 32])
    segment_sizes = (
        np.diff(sums[np.searchsorted(key, pivots)])
        for key, sums in zip(keys, prefix_sums)
    )
    keep_mask = _meets_threshold(np.minimum(*segment_sizes).sum(axis=1), *sizes, share)

    positions = arrays.concat_ranges(starts[keep_mask], counts[0][keep_mask])
    probe_keys = keys[0][positions]
    is_common = (
        keys[1].take(np.searchsorted(keys[1], probe_keys), mode="clip") == probe_keys
    )
    overlaps = np.bincount(
        probe_keys >> 32, np.diff(prefix_sums[0])[positions] * is_common, len(starts)
    )
    return pa.array(
        overlaps / (sum(sizes) - overlaps),
        mask=~_meets_threshold(overlaps, *sizes, share),
    )


def _merge_connected_groups(
    sets: DataFrame, verified_pairs: DataFrame, end: str
) -> DataFrame:
    """Merge the `group` values that are connected by similar pairs."""
    edges = verified_pairs.where("jaccard IS NOT NULL")
    roots = connected_components(edges, f"left_{end}", f"right_{end}")
    merged = sets.join(roots, col("group") == col("node"), "left")
    return merged.withColumn("group", coalesce("root", "group")).drop("node", "root")


def _label_documents(doc_sets: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Join labels to documents on digest; a document with no possible match gets its own id."""
    singletons = doc_sets.where("size(runs) = 0").select("doc_id", "size", "doc_id")
    labelled = doc_sets.where("size(runs) > 0").join(
        labels.toDF("digest", name), "digest"
    )
    return singletons.union(labelled.select("doc_id", "size", name)).toDF(
        "doc_id", "n_shingles", name
    )
