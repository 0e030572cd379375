"""Detect near-duplicate passages with compact windows (Feng and Deng, 2021; Peng et al., 2023).

For a given hash function, each node of the Cartesian tree over a text's shingle hashes represents
all passages whose min-hash is that node's shingle: a *compact window*. A text has far fewer windows
than passages. Intersecting the windows of two hash functions gives the passages that share a
signature, a much more selective key than a single shingle. Each window is paired with the earliest
window in the corpus that has the same signature. Where the intervals of enough signatures point to
the same document, the passages are verified shingle by shingle. This resolves most duplicates with
one comparison each. Windows left uncovered are then compared with all earlier postings for their
signature (see `holders`); postings of skewed signatures are pruned and split first (see `crowds`).
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    sort_array,
    struct,
    substring,
)

from touchline.llm import arrays
from touchline.llm.arrays import Columns
from touchline.llm.corpus import Corpus, split_into_blocks, map_blocks, join_texts
from touchline.llm.crowds import SkewedWindowMatcher
from touchline.llm.exchange import find_duplicate_keys
from touchline.llm.holders import (
    POSTINGS_SCHEMA,
    WINDOW_DTYPE,
    build_posting_rows,
    match_postings,
    uncovered_shingle_mask,
)
from touchline.llm.spans import remove_spans, merge_spans
from touchline.llm.words import NON_SPACE, rolling_hashes, split_words
from touchline.operators.joins import split_by_candidate_keys
from touchline.sources.scratch import materialize

# A window covers `width` passage start positions, beginning `lead` before its min-hash shingle.
_START_RANGE_LAYOUT = {"lead": np.uint8, "width": np.uint8}
_CANDIDATE_SCHEMA = (
    "doc_id long, start long, source_doc_id long, source_start long, length long"
)
_MATCH_SCHEMA = (
    "doc_id long, start_word long, end_word long, "
    "source_doc_id long, source_start_word long, similarity double"
)
_CODE_BYTES = 4

_WINDOW_SCHEMA = "doc_id long, key long, start int, length int, is_open boolean"

# Postings store the words of overlapping windows, so they can be about this many times the text size.
_POSTING_EXPANSION_FACTOR = 16

# Fibonacci hashing (2**32 / golden ratio) scrambles positions; the modular inverse recovers them.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 1 << 32))


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passages of `words` words match if their shingles' Jaccard similarity reaches `threshold`.

    Passages are compared if any of their `signatures` signatures (two min-hashes each) are equal.
    With the defaults, recall is 99.3% for the shortest passages at the threshold, higher for longer
    or more similar ones, and 100% for exact duplicates. `min_signatures` only controls which
    candidates the first pass verifies. A signature with more than `crowd` windows is treated as
    skewed and split into cells of at most about twice that size.
    """

    words: int = 50
    shingle_words: int = 5
    threshold: float = 0.75
    signatures: int = 6
    min_signatures: int = 2
    crowd: int = 1024

    def __post_init__(self) -> None:
        if not 1 <= self.shingles <= 255:
            raise ValueError("A passage must hold between 1 and 255 shingles.")

    @property
    def shingles(self) -> int:
        return self.words - self.shingle_words + 1


def find_similar_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Find spans that are near-duplicates of an earlier passage (earlier by id, then position).

    Returns `doc_id`, `start_word`, `end_word`, the location of the earlier passage
    (`source_doc_id`, `source_start_word`) and the highest `similarity` among the matching passages
    in the span. A span starts and ends with a shingle that also occurs in its source. Spans with
    different sources may overlap. Null, empty and short texts produce no spans, and neither does
    the first occurrence of a passage.

    Texts are not truncated. Rows with a null id are dropped, duplicate ids keep their maximum
    text, other columns are ignored, and empty input returns an empty result.
    """
    corpus = Corpus.of(documents)
    extract = partial(_compute_signatures, search=search)
    build_rows = partial(_build_candidate_and_window_rows, search=search)
    schema = f"{_CANDIDATE_SCHEMA}, windows binary, is_crowded boolean"
    collisions = materialize(
        find_duplicate_keys(corpus, extract, _START_RANGE_LAYOUT, build_rows, schema)
    )
    candidates = collisions.filter("length IS NOT NULL").drop("windows", "is_crowded")
    matches = _match_earliest(corpus, candidates, search)

    packed_windows = collisions.select("doc_id", "windows", "is_crowded")
    skew_matcher = SkewedWindowMatcher(
        search.shingles, search.shingle_words, search.threshold, search.crowd
    )
    skewed_docs = skew_matcher.documents(corpus, packed_windows.filter("is_crowded"))
    skewed_candidates = _skewed_window_candidates(
        skew_matcher, skewed_docs, matches, search
    )
    matches = matches.union(_match_earliest(corpus, skewed_candidates, search))
    spans = _spans_by_document(matches)
    postings = _unresolved_postings(
        corpus, packed_windows.filter("NOT is_crowded"), spans, search
    )
    postings = postings.union(
        skew_matcher.cells(skewed_docs.join(spans, "doc_id", "left"))
    )
    return merge_spans(
        matches.union(_match_postings_by_shard(corpus, postings, search)),
        "source_doc_id",
        source_start_word=F.min(struct("start_word", "source_start_word"))[
            "source_start_word"
        ],
        similarity=F.max("similarity"),
    )


def remove_similar_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the spans found by `find_similar_passages`; see `remove_spans` for the output."""
    return remove_spans(documents, find_similar_passages(documents, search))


def compact_windows(
    hashes: np.ndarray, bounds: np.ndarray, min_width: int
) -> np.ndarray:
    """Return each text's Cartesian tree nodes that span at least `min_width`, in text order.

    The result has three rows (left, minimum, right), where `hashes[minimum]` is the smallest of
    `hashes[left:right]`. All trees are split together, one level at a time. Ties are broken by
    hashed position, which keeps the tree shallow for repetitive text.
    """
    lengths = np.diff(bounds)
    tie_breaks = (
        arrays.concat_ranges(np.zeros_like(lengths), lengths).astype(np.uint32)
        * _HASH_MULTIPLIER
    )
    sort_keys = np.append(hashes >> 32 << 32 | tie_breaks, np.uint64(0))
    spans = np.column_stack([bounds[:-1], bounds[1:]])
    nodes = [np.empty((0, 3), np.int64)]
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= min_width]):
        hashed_positions = np.minimum.reduceat(sort_keys, spans.ravel())[::2].astype(
            np.uint32
        )
        minima = (
            bounds[np.searchsorted(bounds, spans[:, 0], "right") - 1]
            + hashed_positions * _HASH_MULTIPLIER_INVERSE
        )
        nodes.append(np.column_stack([spans[:, 0], minima, spans[:, 1]]))
        spans = np.column_stack([spans[:, 0], minima, minima + 1, spans[:, 1]]).reshape(
            -1, 2
        )
    nodes = np.concatenate(nodes)
    return nodes[arrays.stable_argsort(nodes[:, 1])].T


def _match_earliest(
    corpus: Corpus, candidates: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    pairs = candidates
    for side in ("source_", ""):
        texts, _ = split_by_candidate_keys(
            corpus.texts, candidates.selectExpr(f"{side}doc_id AS doc_id"), "doc_id"
        )
        word_codes = map_blocks(texts, _word_codes, "doc_id long, codes binary")
        byte_start = _CODE_BYTES * col(f"{side}start") + 1
        byte_length = _CODE_BYTES * col("length")
        pairs = (
            pairs.join(word_codes.toDF(f"{side}doc_id", "codes"), f"{side}doc_id")
            .withColumn(
                f"{side}words",
                substring("codes", byte_start.cast("int"), byte_length.cast("int")),
            )
            .drop("codes")
        )
    return materialize(
        map_blocks(
            pairs, partial(_verify, search=search), _MATCH_SCHEMA, column="words"
        )
    )


def _skewed_window_candidates(
    skew_matcher: SkewedWindowMatcher,
    documents: DataFrame,
    matches: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Build candidates pairing the uncovered parts of skewed windows with their first occurrence.

    This resolves the many duplicates of a common passage that also share one or two adjacent words.
    """

    def build_block_candidates(block: pa.RecordBatch) -> dict:
        windows = skew_matcher.leads(block) | {"lead": 0, "width": 1}
        return _build_candidates(windows, replace(search, min_signatures=1))

    docs_with_spans = documents.join(_spans_by_document(matches), "doc_id", "left")
    return materialize(
        map_blocks(
            docs_with_spans, build_block_candidates, _CANDIDATE_SCHEMA, column="codes"
        )
    )


def _spans_by_document(matches: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_list(struct("start_word", "end_word"))).alias(
        "spans"
    )
    return materialize(merge_spans(matches).groupBy("doc_id").agg(sorted_spans))


def _unresolved_postings(
    corpus: Corpus,
    packed_windows: DataFrame,
    spans: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Return all postings for keys that have a later window not covered by `spans`."""
    windows = map_blocks(
        packed_windows.join(spans, "doc_id", "left"),
        _unpack_windows,
        _WINDOW_SCHEMA,
        column="windows",
    )
    windows_by_doc = materialize(
        windows.join(windows.filter("is_open").select("key").distinct(), "key", "semi")
        .groupBy("doc_id")
        .agg(collect_list(struct("key", "start", "length")).alias("windows"))
        .join(spans, "doc_id", "left")
    )
    texts = join_texts(windows_by_doc, corpus.texts)
    return map_blocks(texts, partial(_window_codes, search=search), POSTINGS_SCHEMA)


def _match_postings_by_shard(
    corpus: Corpus, postings: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    scaled_corpus = replace(
        corpus, stored_bytes=_POSTING_EXPANSION_FACTOR * corpus.stored_bytes
    )
    return scaled_corpus.map_shards(
        postings.withColumn(
            "shard", pmod("key", lit(scaled_corpus.shards)).cast("int")
        ),
        lambda shard: match_postings(
            shard, search.words, search.shingle_words, search.threshold
        ),
        _MATCH_SCHEMA,
    )


def _unpack_windows(block: pa.RecordBatch) -> dict:
    """Explode to one row per window; `is_open` marks later windows not contained in any span."""
    windows, counts = arrays.from_binary(block["windows"], WINDOW_DTYPE)
    rows = arrays.counts_to_segment_ids(counts)
    span_rows, *bounds = arrays.flatten_struct_lists(block["spans"])
    span_starts, span_ends = (
        np.append(-1, span_rows << 32 | bound) for bound in bounds
    )
    starts = rows << 32 | windows["start"]
    covered_until = span_ends[np.searchsorted(span_starts, starts, "right") - 1]
    return {
        "doc_id": block["doc_id"].take(rows),
        **{name: windows[name].copy() for name in ("key", "start", "length")},
        "is_open": windows["later"] & (covered_until < starts + windows["length"]),
    }


def _window_codes(block: pa.RecordBatch, search: PassageSearchConfig) -> dict:
    """Build postings with each window's word codes and a mask of shingles not covered by `spans`."""
    words = split_words(block["text"], NON_SPACE)
    overlap = search.shingle_words - 1
    uncovered = uncovered_shingle_mask(block["spans"], words.bounds, overlap)
    rows, *fields = arrays.flatten_struct_lists(block["windows"])
    windows = dict(zip(WINDOW_DTYPE.names, fields))
    starts = words.bounds[rows] + windows["start"]
    codes = words.hashes.astype(np.uint32)
    return build_posting_rows(
        block["doc_id"].take(rows), windows, starts, codes, uncovered, overlap
    )


def _compute_signatures(block: pa.RecordBatch, search: PassageSearchConfig) -> Columns:
    results = []
    for part in split_into_blocks([block]):
        shingles, counts = split_words(part["text"], NON_SPACE).grams(
            search.shingle_words
        )
        bounds = arrays.counts_to_offsets(counts)
        doc_ids = part["doc_id"].to_numpy()
        compute_windows = partial(_signature_windows, shingles, bounds, search=search)
        windows = arrays.concatenate(
            list(map(compute_windows, range(search.signatures)))
        )
        windows = arrays.select(windows, arrays.stable_argsort(windows["position"]))
        rows = np.searchsorted(bounds, windows["position"], "right") - 1
        windows["position"] -= bounds[rows]
        results.append(windows | {"doc_id": doc_ids[rows]})
    return arrays.concatenate(results)


def _signature_windows(
    shingles: np.ndarray, bounds: np.ndarray, number: int, search: PassageSearchConfig
) -> Columns:
    """Intersect the compact windows of two hash functions, as intervals of passage starts."""
    intervals = []
    for multiplier in arrays.mix_hash(np.array([2 * number, 2 * number + 1])) | 1:
        left, minimum, right = compact_windows(
            shingles * multiplier, bounds, search.shingles
        )
        first = np.maximum(left, minimum - search.shingles + 1)
        intervals.append((first, np.minimum(minimum, right - search.shingles), minimum))
    starts = arrays.distinct(np.concatenate([first for first, _, _ in intervals]))
    keys = np.full(len(starts), number)
    last_starts = starts + search.shingles
    for first, last, minimum in intervals:
        interval_idx = np.searchsorted(first, starts, "right") - 1
        anchors = minimum[interval_idx]
        last_starts = np.minimum(last_starts, last[interval_idx])
        keys = arrays.combine_hashes(keys, shingles[anchors])
    return {
        "key": keys,
        "position": anchors,
        "lead": anchors - starts,
        "width": last_starts - starts + 1,
    }


def _build_candidate_and_window_rows(
    windows: Columns, search: PassageSearchConfig
) -> dict:
    """Return `_build_candidates` rows, then packed `windows` grouped by document and skew flag."""
    doc_ids = windows["doc_id"]
    positions = windows["position"]
    packed = np.empty(len(doc_ids), WINDOW_DTYPE)
    packed["key"], packed["start"] = (
        windows["key"].view(np.int64),
        positions - windows["lead"],
    )
    packed["length"] = windows["width"].astype(np.int32) + search.words - 1
    packed["later"] = (doc_ids != windows["first_doc_id"]) | (
        positions != windows["first_position"]
    )
    is_skewed = windows["count"] > search.crowd
    order = np.lexsort([doc_ids, is_skewed])
    run_starts, counts = arrays.runs(doc_ids[order], is_skewed[order])
    window_rows = {
        "doc_id": doc_ids[order[run_starts]],
        "windows": arrays.binary_array(packed[order], counts),
    }
    window_rows["is_crowded"] = is_skewed[order[run_starts]]
    tables = [pa.table(_build_candidates(windows, search)), pa.table(window_rows)]
    combined = pa.concat_tables(tables, promote_options="default")
    return dict(zip(combined.column_names, combined.columns))


def _build_candidates(windows: Columns, search: PassageSearchConfig) -> dict:
    """Pad windows with enough support on both sides and merge them into spans per alignment."""
    window_starts = windows["position"].astype(np.int64) - windows["lead"]
    hits = {
        "doc_id": windows["doc_id"],
        "source": windows["first_doc_id"],
        "shift": windows["first_position"].astype(np.int64) - windows["position"],
        "start": window_starts,
        "end": window_starts + windows["width"],
    }
    is_disjoint = (hits["doc_id"] != hits["source"]) | (hits["shift"] <= -search.words)
    hits = arrays.select(hits, is_disjoint)
    order = np.lexsort([hits[name] for name in ("start", "shift", "source", "doc_id")])
    hits = arrays.select(hits, order)
    hits = arrays.select(hits, _has_support(hits, search.min_signatures))

    starts = np.maximum(hits["start"] - search.words, np.maximum(-hits["shift"], 0))
    ends = hits["end"] + 2 * search.words
    _, run_lengths = arrays.runs(hits["doc_id"], hits["source"], hits["shift"])
    group_offsets = arrays.counts_to_segment_ids(run_lengths) << 32
    running_max_end = np.maximum.accumulate(group_offsets + ends)
    run_starts = np.flatnonzero(
        group_offsets + starts > np.concatenate([[-1], running_max_end])[:-1]
    )
    return {
        "doc_id": hits["doc_id"][run_starts],
        "start": starts[run_starts],
        "source_doc_id": hits["source"][run_starts],
        "source_start": (starts + hits["shift"])[run_starts],
        "length": np.maximum.reduceat(ends, run_starts) - starts[run_starts],
    }


def _has_support(hits: Columns, min_support: int) -> np.ndarray:
    """Flag intervals with a point covered by at least `min_support` intervals of a document pair."""
    _, run_lengths = arrays.runs(hits["doc_id"], hits["source"])
    group_offsets = arrays.counts_to_segment_ids(run_lengths) << 32
    starts = group_offsets + hits["start"]
    ends = group_offsets + hits["end"]
    points = np.sort(starts)
    depths = np.arange(1, len(points) + 1) - np.searchsorted(
        np.sort(ends), points, "right"
    )
    supported_points = points[depths >= min_support]
    return np.searchsorted(supported_points, ends) > np.searchsorted(
        supported_points, starts
    )


def _word_codes(block: pa.RecordBatch) -> dict:
    words = split_words(block["text"], NON_SPACE)
    codes = arrays.binary_array(words.hashes.astype(np.uint32), words.counts)
    return {"doc_id": block["doc_id"], "codes": codes}


def _verify(pairs: pa.RecordBatch, search: PassageSearchConfig) -> dict:
    """Compute sliding-window Jaccard similarity for each pair and merge the matches into spans."""
    sides = [
        arrays.from_binary(pairs[name], np.uint32) for name in ("words", "source_words")
    ]
    counts = np.maximum(
        np.minimum(sides[0][1], sides[1][1]) - search.shingle_words + 1, 0
    )
    rows = arrays.counts_to_segment_ids(counts)
    bounds = arrays.counts_to_offsets(counts)
    target_hashes, source_hashes = (
        rolling_hashes(codes, search.shingle_words)[
            arrays.concat_ranges(arrays.counts_to_offsets(lengths)[:-1], counts)
        ]
        + arrays.mix_hash(rows)
        for codes, lengths in sides
    )
    unique_hashes, shingle_ids = np.unique(
        np.stack([target_hashes, source_hashes]), return_inverse=True
    )
    union_sizes = _distinct_counts(shingle_ids, search.shingles)
    total_sizes = sum(
        _distinct_counts(side[None], search.shingles) for side in shingle_ids
    )
    similarity = (total_sizes - union_sizes) / union_sizes
    similarity[np.arange(len(rows)) + search.shingles > bounds[rows + 1]] = 0
    match_starts = np.flatnonzero(similarity >= search.threshold)

    covered = (
        arrays.coverage_counts(match_starts, match_starts + search.shingles, len(rows))
        > 0
    )
    span_starts, span_lengths = arrays.runs(covered, rows)
    in_source = np.zeros(len(unique_hashes), bool)
    in_source[shingle_ids[1]] = True
    shared_idx = np.flatnonzero(covered & in_source[shingle_ids[0]])
    span_ids = arrays.counts_to_segment_ids(span_lengths)[shared_idx]
    run_starts, lengths = arrays.runs(span_ids)
    matched_rows = rows[shared_idx[run_starts]]
    offsets = shared_idx[run_starts] - bounds[matched_rows]
    start = pairs["start"].to_numpy()[matched_rows]
    return {
        "doc_id": pairs["doc_id"].take(matched_rows),
        "start_word": start + offsets,
        "end_word": start
        + shared_idx[run_starts + lengths - 1]
        - bounds[matched_rows]
        + search.shingle_words,
        "source_doc_id": pairs["source_doc_id"].take(matched_rows),
        "source_start_word": pairs["source_start"].to_numpy()[matched_rows] + offsets,
        "similarity": np.maximum.reduceat(similarity, span_starts)[
            span_ids[run_starts]
        ],
    }


def _distinct_counts(ids: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct values in `ids[:, i : i + width]` for each position `i`."""
    size = ids.shape[1]
    occurrences = np.sort((ids << 32 | np.arange(size)).ravel())
    positions = occurrences & 0xFFFFFFFF
    # Count an occurrence only in windows that do not also contain the previous one of the same id.
    window_counts = np.minimum(np.diff(occurrences, prepend=-width), width)
    return arrays.coverage_counts(
        np.maximum(positions - window_counts + 1, 0), positions + 1, size
    )
