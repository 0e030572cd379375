"""Select the comment that best represents fan sentiment for each match.

A model classifies each comment's sentiment, and only those with the match's dominant sentiment are
kept. They are summed into a centroid of term weights, which boosts upvoted comments and applies
inverse document frequency (IDF) across matches. The comment most similar to the leave-one-out
centroid is selected. The cost is linear in the number of tokens, with no pairwise comparisons.
"""

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    min_by,
    sqrt,
    struct,
)

from touchline.functions.columns import fields
from touchline.functions.text import extract_letter_tokens
from touchline.models.mood import predict_moods
from touchline.operators.joins import lookup_join
from touchline.operators.keyed import get_latest_per_key
from touchline.sources.scratch import materialize, materialize_with_metrics

# Placeholder text that the forum shows for deleted or removed comments.
PLACEHOLDERS = ("[deleted]", "[removed]")
MIN_WORD_LENGTH = 3

_COMMENT_KEY = ["match_id", "comment_id"]


def get_match_comments(records: DataFrame, comments: DataFrame) -> DataFrame:
    """Union and deduplicate each match's quotable stored and live comments, preferring live ones."""
    threads = records.select("match_id", inline("threads"))
    stored = threads.select(
        "match_id", "thread_id", explode("comments").alias("comment")
    ).select(
        "match_id",
        "thread_id",
        *fields("comment", "body", "score", "author", comment_id="id"),
    )
    live = comments.join(
        threads.select("match_id", "thread_id").distinct(), "thread_id"
    )
    combined = stored.withColumn("is_live", lit(False)).unionByName(
        live.select(*stored.columns).withColumn("is_live", lit(True))
    )
    has_words = col("body").rlike(rf"\p{{L}}{{{MIN_WORD_LENGTH}}}")
    is_quotable = isnotnull("comment_id") & has_words & ~col("body").isin(*PLACEHOLDERS)
    order_by = ["is_live", "score", "thread_id", "body", "author"]
    return get_latest_per_key(
        combined.filter(is_quotable), _COMMENT_KEY, order_by
    ).drop("is_live")


def filter_to_dominant_sentiment(comments: DataFrame, mood_model: Model) -> DataFrame:
    """Keep comments with their match's most frequent `mood` and add its `mood_share`.

    Ties are broken by the model's summed confidence.
    """
    predictions = materialize(predict_moods(mood_model, comments))
    mood_counts = predictions.groupBy("match_id", "mood").agg(
        count("*").alias("count"), F.round(F.sum("confidence"), 6).alias("confidence")
    )
    dominant_moods = mood_counts.groupBy("match_id").agg(
        F.max(struct("count", "confidence", "mood"))["mood"].alias("mood"),
        (F.max("count") / F.sum("count")).alias("mood_share"),
    )
    return lookup_join(
        predictions.drop("confidence"), dominant_moods, ["match_id", "mood"]
    )


def select_representative_comments(
    records: DataFrame, comments: DataFrame, mood_model: Model
) -> DataFrame:
    """Select each match's comment with the highest similarity (`agreement`) to other candidates."""
    candidates, metrics = materialize_with_metrics(
        filter_to_dominant_sentiment(get_match_comments(records, comments), mood_model),
        matches=approx_count_distinct("match_id"),
    )
    score_weight = 1 + log1p(greatest("score", lit(0)))
    words = array_distinct(extract_letter_tokens("body", MIN_WORD_LENGTH))
    tokens = candidates.select(
        *_COMMENT_KEY, score_weight.alias("support"), explode_outer(words).alias("word")
    )

    centroids = materialize(
        tokens.groupBy("match_id", "word").agg(F.sum("support").alias("votes"))
    )
    idf = centroids.groupBy("word").agg(
        log1p(metrics["matches"] / count("*")).alias("rarity")
    )
    weight = col("rarity") ** 2
    similarity = F.sum(weight * (col("votes") - col("support"))) / sqrt(F.sum(weight))
    scored = (
        lookup_join(tokens, lookup_join(centroids, idf, "word"), ["match_id", "word"])
        .groupBy(*_COMMENT_KEY, "support")
        .agg(F.round(similarity, 6).alias("agreement"))
    )
    sort_key = struct(-col("agreement"), -col("support"), "comment_id")
    selected = scored.groupBy("match_id").agg(
        min_by("comment_id", sort_key).alias("comment_id"),
        F.max("agreement").alias("agreement"),
        count("*").alias("candidates"),
    )
    return candidates.join(selected, _COMMENT_KEY)
