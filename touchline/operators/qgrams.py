"""Substring and fuzzy matching of known words using an inverted q-gram index.

A typo changes at most q of a word's q-grams, so a match must share all but q of them: the *count
filter* (Ukkonen, 1992). A match therefore contains at least one of any q + 1 grams, so each word
only needs to be indexed by its rarest ones: the *prefix filter* (Chaudhuri, Ganti and Kaushik,
2006). As a result, frequent grams such as common name suffixes generate no candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    desc,
    explode_outer,
    length,
    lit,
    regexp_extract_all,
)

from touchline.functions.columns import collect_sorted
from touchline.operators.joins import lookup_join, disable_broadcast
from touchline.operators.keyed import get_top_n_per_key

GRAM_LENGTH = 4

# Minimum number of a word's `grams` that a match must share. Short words may not tolerate a typo.
_MIN_SHARED_GRAMS = f"greatest(size(grams) - {GRAM_LENGTH}, int(ceil(size(grams) / 2)))"


def build_qgram_index(words: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Index each distinct `word` by its rarest grams, within each `group_cols` group.

    Each posting holds one `gram`, all the word's `grams` (rarest first), their bit `signature`, and
    `spare`, the number of grams a match may lack. Words shorter than `GRAM_LENGTH` are skipped.
    """
    distinct_words = (
        words.select(*group_cols, "word")
        .filter(length("word") >= GRAM_LENGTH)
        .distinct()
    )
    # The prefix filter is valid for any gram ordering, so grams are ranked once across all groups.
    postings = _explode_qgrams(distinct_words, "word", ())
    ranked = (
        lookup_join(
            postings, disable_broadcast(postings.groupBy("gram").count()), "gram"
        )
        .groupBy("word", "signature")
        .agg(collect_sorted("gram", "count").alias("grams"))
        .selectExpr("*", f"size(grams) - {_MIN_SHARED_GRAMS} AS spare")
    )
    word_grams = lookup_join(distinct_words, disable_broadcast(ranked), "word")
    return word_grams.selectExpr(
        *group_cols, *ranked.columns, "explode(slice(grams, 1, spare + 1)) AS gram"
    )


def find_closest_words(
    queries: DataFrame, index: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Match each distinct `seen` value to the indexed words with the highest gram overlap, `share`.

    Exact substrings always match, with a share of 1. Other words must pass the count filter.
    """
    shared_grams = "filter(grams, own -> contains(seen, own))"
    pairs = (
        _explode_qgrams(queries, "seen", group_cols)
        .withColumnRenamed("signature", "seen_signature")
        .join(disable_broadcast(index), [*group_cols, "gram"])
        # Each missing signature bit implies a missing gram, which prunes most pairs cheaply.
        .filter("bit_count(signature & ~seen_signature) <= spare")
        # The join emits a pair once per shared indexed gram; keep the first to deduplicate.
        .filter(
            f"size({shared_grams}) >= {_MIN_SHARED_GRAMS} AND get({shared_grams}, 0) = gram"
        )
        .selectExpr(
            *group_cols, "seen", "word", f"size({shared_grams}) / size(grams) AS share"
        )
    )
    return get_top_n_per_key(
        pairs, [*group_cols, "seen"], [desc("share")], 1, "rank"
    ).drop("rank")


def _explode_qgrams(
    df: DataFrame, text_col: str, group_cols: Sequence[str]
) -> DataFrame:
    texts = (
        df.select(*group_cols, text_col)
        .filter(length(text_col) >= GRAM_LENGTH)
        .distinct()
    )
    signature = (
        "aggregate(own, 0L, (bits, gram) -> bits | shiftleft(1L, hash(gram) & 63))"
    )
    with_signature = texts.withColumn("own", _extract_qgrams(text_col)).selectExpr(
        "*", f"{signature} AS signature"
    )
    return with_signature.select(
        *group_cols, text_col, "signature", explode_outer("own").alias("gram")
    )


def _extract_qgrams(text_col: str) -> Column:
    return array_distinct(
        regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{GRAM_LENGTH}}}))"))
    )
