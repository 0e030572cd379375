"""Fuzzy string similarity scores from 0 to 100. Arguments must not be null.

Both measures build on the *ratio* of two strings: 200 times the length of their longest common
subsequence, divided by the sum of their lengths. An empty string scores 0.
"""

from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType

from touchline.functions.subsequence import (
    letter_tallies,
    listed_word_set_ratios,
    window_ratios,
    word_set_ratios,
)

# Both measures are deterministic. Marking them nondeterministic stops the optimizer from
# duplicating the expensive UDF call in every filter that references its result.

# Token set similarity of two `sorted_words` strings; scores 100 if one is a subset of the other.
word_set_ratio = pandas_udf(word_set_ratios, DoubleType()).asNondeterministic()

# `word_set_ratio` for each string in an array, so the other string is serialized to Python once.
word_set_ratio_of_each = arrow_udf(
    listed_word_set_ratios, ArrayType(DoubleType())
).asNondeterministic()

# Similarity between the shorter string and the best-matching substring of the longer one.
partial_ratio = pandas_udf(window_ratios, DoubleType()).asNondeterministic()

# Each bit set in one string's mask but not in another's is a letter occurrence they cannot share.
letter_bitmask = pandas_udf(letter_tallies, LongType())
