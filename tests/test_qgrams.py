import math
import random

from tests.support.datasets import collect_sorted_tuples
from touchline.operators.qgrams import (
    GRAM_LENGTH,
    find_closest_words,
    build_qgram_index,
)


def grams(word: str) -> set[str]:
    return {
        word[start : start + GRAM_LENGTH]
        for start in range(len(word) - GRAM_LENGTH + 1)
    }


def test_qgram_index_lookup_matches_brute_force(spark):
    rng = random.Random(2)
    vocabulary, queries = (
        [(n % 2, "".join(rng.choices("abé", k=rng.randint(0, 16)))) for n in range(300)]
        for _ in range(2)
    )
    expected = []
    for group, text in set(queries):
        scores = {}
        for word in {word for key, word in vocabulary if key == group and grams(word)}:
            gram_count = len(grams(word))
            overlap = len(grams(word) & grams(text))
            if overlap >= max(gram_count - GRAM_LENGTH, math.ceil(gram_count / 2)):
                scores[word] = overlap / gram_count
        max_score = max(scores.values(), default=None)
        expected += [
            (group, text, word, max_score)
            for word in scores
            if scores[word] == max_score
        ]
    index_df = build_qgram_index(
        spark.createDataFrame([*vocabulary, (0, None)], "day int, word string"), ["day"]
    )
    result_df = find_closest_words(
        spark.createDataFrame(queries, "day int, seen string"), index_df, ["day"]
    )
    assert collect_sorted_tuples(result_df) == sorted(expected) and len(expected) > 300


def test_common_suffix_is_not_indexed(spark):
    words = [
        (f"{first}{second}{first}{second}xfordshire",)
        for first in "abc"
        for second in "klm"
    ]
    index_df = build_qgram_index(spark.createDataFrame(words, "word string"))
    assert index_df.count() == len(words) * (GRAM_LENGTH + 1)
    assert index_df.filter("gram IN ('shir', 'hire')").isEmpty()
