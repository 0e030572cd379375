"""Evaluate matcher accuracy against hand-labelled threads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, equal_null, floor

from touchline.operators.joins import disable_broadcast

SCORE_BUCKET_WIDTH = 5


def compute_accuracy_by_score(
    links: DataFrame, labelled_threads: DataFrame
) -> DataFrame:
    """Compute accuracy on labelled threads per score bucket, with `score_from` as its lower bound.

    Unlinked threads fall in the null bucket and count as correct if their label has no match. Poor
    `accuracy` in the low buckets indicates that the threshold is too low.
    """
    score_bucket = (
        floor(F.round("match_score", 6) / SCORE_BUCKET_WIDTH) * SCORE_BUCKET_WIDTH
    ).alias("score_from")
    correct_count = count_if(equal_null("match_id", "label_match_id"))
    return (
        links.join(disable_broadcast(labelled_threads), "thread_id")
        .groupBy(score_bucket)
        .agg(count("*").alias("threads"), correct_count.alias("right_answers"))
        .withColumn("accuracy", col("right_answers") / col("threads"))
    )
