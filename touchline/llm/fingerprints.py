"""Document fingerprints from closed syncmers (Edgar, 2021), using only native Spark expressions.

A word `k`-gram is a closed syncmer if its minimum-hash `s`-gram is at its start or end. Selection
depends only on the `k`-gram itself, so edits elsewhere never remove an anchor, and two texts that
share `2k - s - 1` consecutive words always share an anchor.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from touchline.llm.corpus import document_texts
from touchline.operators.joins import lookup_join

# Match runs of non-whitespace, or single characters in scripts written without spaces.
_WORD_PATTERN = r"[^\s\x{E00}-\x{EFF}\x{2E80}-\x{9FFF}]+|\S"


@dataclass(frozen=True)
class Syncmers:
    """Syncmer parameters. About `2 / (k - s + 1)` of all word `k`-grams are selected as anchors."""

    k: int = 8
    s: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("The inner runs must be shorter than the anchors.")


def anchors(text: Column, syncmers: Syncmers = Syncmers()) -> Column:
    """Return a text's fingerprint: its anchors in order, each with a word `position` and `hash`.

    If a text has words but no syncmer, the whole text is one anchor. Null or blank text has none.
    """
    width = syncmers.k - syncmers.s + 1

    def build_anchor(position: Column, *content: Column) -> Column:
        return struct(position.alias("position"), xxhash64(*content).alias("hash"))

    def find_syncmers(sgram_hashes: Column) -> Column:
        # Index elements individually, because inside a lambda `slice` copies the whole array.
        def get_hashes(start: Column, offsets: Iterable[int]) -> list[Column]:
            return [sgram_hashes[start + offset] for offset in offsets]

        def is_closed(start: Column) -> Column:
            first, *middle, last = get_hashes(start, range(width))
            return least(first, last) <= least(first, *middle, last)

        tile_offsets = [*range(0, width - 1, syncmers.s), width - 1]
        starts = F.filter(_starts(sgram_hashes, width), is_closed)
        return transform(
            starts, lambda start: build_anchor(start, *get_hashes(start, tile_offsets))
        )

    def fingerprint_words(words: Column) -> Column:
        sgram_hashes = transform(
            _starts(words, syncmers.s),
            lambda start: xxhash64(
                *(words[start + offset] for offset in range(syncmers.s))
            ),
        )

        def apply_fallback(selected: Column) -> Column:
            needs_fallback = (size(selected) == 0) & (size(words) > 0)
            return when(needs_fallback, array(build_anchor(lit(0), words))).otherwise(
                selected
            )

        return _let(_let(sgram_hashes, find_syncmers), apply_fallback)

    return _let(
        regexp_extract_all(coalesce(text, lit("")), lit(_WORD_PATTERN), 0),
        fingerprint_words,
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1. Two empty fingerprints score 1.

    This is the Jaccard similarity over anchors and adjacent anchor pairs with their gaps, so
    shared anchors count fully only when they have the same spacing in both fingerprints.
    """

    def jaccard(left: Column, right: Column) -> Column:
        total_size = size(left) + size(right)
        overlap = size(array_intersect(left, right))
        return _let(
            overlap, lambda n: coalesce(try_divide(n, total_size - n), lit(1.0))
        )

    return _let(
        array(_fingerprint_features(first), _fingerprint_features(second)),
        lambda pair: jaccard(pair[0], pair[1]),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format anchors as `position:hash` for display and export, using each hash's top 32 bits."""

    def format_anchor(anchor: Column) -> Column:
        short_hash = F.hex(shiftrightunsigned(anchor["hash"], 32))
        return concat(anchor["position"].cast("string"), lit(":"), short_hash)

    return array_join(transform(fingerprint, format_anchor), " ")


def fingerprint_documents(
    documents: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Compute the `anchors` of each document. Null or blank text has none.

    Texts are not truncated. Documents with a null id are dropped, duplicate ids keep the greatest
    text, other columns are ignored, and empty input returns an empty result.
    """
    anchors_col = anchors(col("text"), syncmers).alias("anchors")
    return document_texts(documents).select("doc_id", anchors_col)


def aligned_matches(fingerprints: DataFrame, min_anchors: int = 3) -> DataFrame:
    """Find anchors in stored fingerprints that match an earlier document at a constant offset.

    Each anchor is joined only to its earliest occurrence, so a common passage costs one row per
    copy. Returns `doc_id`, `source_doc_id`, `shift` (source position minus document position), and
    the `n_anchors` with that shift, spanning `first_position` to `last_position`.
    """
    postings = fingerprints.select("doc_id", inline("anchors"))
    earliest = postings.groupBy("hash").agg(
        F.min(struct("doc_id", "position")).alias("source")
    )
    shift = col("source.position") - col("position")
    return (
        lookup_join(postings, earliest, "hash")
        .filter("doc_id != source.doc_id")
        .groupBy(
            "doc_id", col("source.doc_id").alias("source_doc_id"), shift.alias("shift")
        )
        .agg(
            count("*").alias("n_anchors"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
        .filter(col("n_anchors") >= min_anchors)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; Spark would inline it into nested lambdas."""
    return transform(array(value), body)[0]


def _starts(values: Column, width: int) -> Column:
    """Return the start index of each sliding window of `width` values."""
    last = size(values) - width
    return when(last >= 0, sequence(lit(0), last)).otherwise(array().cast("array<int>"))


def _fingerprint_features(fingerprint: Column) -> Column:
    def build_features(anchor_array: Column) -> Column:
        def hash_pair(index: Column) -> Column:
            left = anchor_array[index]
            right = anchor_array[index + 1]
            return xxhash64(
                left["hash"], right["hash"], right["position"] - left["position"]
            )

        return array_union(
            anchor_array["hash"], transform(_starts(anchor_array, 2), hash_pair)
        )

    return _let(fingerprint, build_features)
