"""Shuffle-based containment join for benchmarks that are too large to broadcast.

The corpus is scanned three times, regardless of benchmark size. Only a fixed-size bitmap is
broadcast. It filters out most shingles before the shuffle, and the join drops its false positives.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from touchline.llm import arrays
from touchline.llm.corpus import map_blocks
from touchline.llm.item_windows import SHINGLE_WORDS, Windows, find_shingles
from touchline.llm.words import ALPHANUMERIC, Words, split_words
from touchline.operators.joins import lookup_join
from touchline.sources.scratch import materialize, materialize_with_metrics

# Bitmap size in 64-bit words (16 MB).
BITMAP_WORDS = 1 << 21

_HASH_BYTES = 8
_WINDOW_SCHEMA = (
    "words binary, length long, shingles array<long>, item_ids array<string>"
)
_OCCURRENCE_SCHEMA = (
    "doc_id long, shingle long, position long, before long, after long, context binary"
)

_ShingleFinder = Callable[[Words], arrays.Columns]


def joined_overlap(texts: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Return each text's `n_words`, sorted `hit_words` and the `item_ids` of windows it contains."""
    item_windows = map_blocks(
        items, partial(_list_windows, window_words=window_words), _WINDOW_SCHEMA
    )
    sizes = collect_set(least("length", lit(SHINGLE_WORDS)))
    windows, metrics = materialize_with_metrics(item_windows, sizes=sizes)
    prefixes = materialize(_prefixes(texts, windows, metrics["sizes"]))
    candidates = _find_candidates(texts, prefixes, metrics["sizes"], window_words)
    matches = materialize(candidates.join(windows, "words", "semi"))

    hit_positions = sequence("start", col("start") + col("length") - 1)
    hits = matches.select("doc_id", explode(hit_positions).alias("hit"))
    item_lookup = windows.select("words", explode("item_ids").alias("item_id"))
    matched_items = (
        matches.select("doc_id", "words")
        .distinct()
        .join(item_lookup, "words")
        .drop("words")
    )
    return (
        map_blocks(texts, _count_words, "doc_id long, n_words long")
        .unionByName(hits, allowMissingColumns=True)
        .unionByName(matched_items, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            sort_array(collect_set("hit")).alias("hit_words"),
            collect_set("item_id").alias("item_ids"),
        )
    )


def _list_windows(block: pa.RecordBatch, window_words: int) -> dict:
    windows = Windows.of(split_words(block["text"], ALPHANUMERIC), window_words)
    shingles = windows.shingles()
    words = windows.words[arrays.concat_ranges(windows.starts, windows.lengths)]
    shingle_counts = np.bincount(shingles["window"])
    return {
        "words": arrays.binary_array(words, windows.lengths),
        "length": windows.lengths,
        "shingles": arrays.list_array(shingles["hash"].view(np.int64), shingle_counts),
        "item_ids": arrays.list_array(
            block["item_id"].take(windows.items), windows.item_counts
        ),
    }


def _count_words(block: pa.RecordBatch) -> dict:
    return {
        "doc_id": block["doc_id"],
        "n_words": split_words(block["text"], ALPHANUMERIC).counts,
    }


def _build_shingle_finder(wanted: DataFrame, sizes: list[int]) -> _ShingleFinder:
    """Build a finder for all occurrences of each `shingle` in `wanted`, allowing false positives."""
    word_index = shiftrightunsigned("shingle", 6) % BITMAP_WORDS
    bitmask = expr("bit_or(shiftleft(1L, int(shingle & 63)))")
    indices, values = wanted.groupBy(word_index).agg(bitmask).toArrow().columns
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    bitmap[indices.to_numpy()] = values.to_numpy()
    bitmap_bc = wanted.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        return (
            bitmap_bc.value[(hashes >> 6) % len(bitmap_bc.value)] >> (hashes & 63) & 1
        )

    return partial(find_shingles, sizes=sizes, is_wanted=might_contain)


def _prefixes(texts: DataFrame, windows: DataFrame, sizes: list[int]) -> DataFrame:
    """Return each window's rarest `shingle`, its `offset` and the window's `length`.

    Rows are deduplicated on all three columns, so a shingle has at most a few dozen rows. Windows
    with a shingle that is absent from the corpus cannot match and are dropped.
    """
    shingles = posexplode("shingles").alias("offset", "shingle")
    postings = windows.select(xxhash64("words").alias("window"), "length", shingles)
    find_occurrences = _build_shingle_finder(postings, sizes)

    def count_shingles(block: pa.RecordBatch) -> dict:
        occurrences = find_occurrences(split_words(block["text"], ALPHANUMERIC))
        hashes, counts = np.unique(occurrences["hash"], return_counts=True)
        return {"shingle": hashes.view(np.int64), "n": counts}

    partial_counts = map_blocks(
        texts.select("text"), count_shingles, "shingle long, n long"
    )
    counts = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    return (
        lookup_join(postings, counts, "shingle", "left")
        .fillna({"n": 0})
        .groupBy("window", "length")
        .agg(F.min(struct("n", "shingle", "offset")).alias("rarest"))
        .filter("rarest.n > 0")
        .select("rarest.shingle", "rarest.offset", "length")
        .distinct()
    )


def _find_candidates(
    texts: DataFrame, prefixes: DataFrame, sizes: list[int], window_words: int
) -> DataFrame:
    """Return the `words` of each span that has a window's prefix shingle at the same offset."""
    find_occurrences = _build_shingle_finder(prefixes, sizes)
    max_offset = max(window_words - SHINGLE_WORDS, 0)

    def extract_context(block: pa.RecordBatch) -> dict:
        words = split_words(block["text"], ALPHANUMERIC)
        occurrences = find_occurrences(words)
        rows = occurrences["row"]
        word_indices = occurrences["place"]
        positions = word_indices - words.bounds[rows]
        before = np.minimum(positions, max_offset)
        after = np.minimum(words.counts[rows] - positions, window_words)
        context = words.hashes[
            arrays.concat_ranges(word_indices - before, before + after)
        ]
        return {
            "doc_id": block["doc_id"].take(rows),
            "shingle": occurrences["hash"].view(np.int64),
            "position": positions,
            "before": before,
            "after": after,
            "context": arrays.binary_array(context, before + after),
        }

    offset, length = col("offset"), col("length")
    context_offset = col("before") - offset
    substring_args = (_HASH_BYTES * context_offset + 1).cast("int"), (
        _HASH_BYTES * length
    ).cast("int")
    return (
        map_blocks(texts, extract_context, _OCCURRENCE_SCHEMA)
        .join(prefixes, "shingle")
        .filter((context_offset >= 0) & (length - offset <= col("after")))
        .withColumn("start", col("position") - offset)
        .select(
            "doc_id",
            "start",
            "length",
            substring("context", *substring_args).alias("words"),
        )
    )
