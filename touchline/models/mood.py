"""Sentiment classifier trained on labelled comments."""

from datetime import datetime

from pyspark.ml import Model
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    element_at,
    isnotnull,
    lit,
)

from touchline.functions.text import extract_letter_tokens
from touchline.models import training
from touchline.operators.frames import measure
from touchline.workspace import JobResult, Workspace, job

NAME = "comment_mood"
MOODS = ["neutral", "positive", "negative"]
HASH_BUCKETS = 1 << 16


def fit_mood_model(comments: DataFrame) -> Model:
    """Fit naive Bayes on deduplicated comments that have a `label_mood`."""
    labelled = comments.filter(col("label_mood").isin(MOODS) & isnotnull("body"))
    label = array_position(lit(MOODS), col("label_mood")) - 1
    train_df = labelled.select("comment_id", "body", label.alias("label")).distinct()
    train_df = training.with_prior(train_df, [0.0, 1.0, 2.0], body=lit(""))
    return NaiveBayes(predictionCol="").fit(_vectorize_comments(train_df))


def predict_moods(model: Model, comments: DataFrame) -> DataFrame:
    """Add the predicted `mood` and its `confidence`, using only `body` as input."""
    scored = model.transform(_vectorize_comments(comments)).withColumn(
        "chances", training.probabilities()
    )
    confidence = array_max("chances")
    mood = element_at(lit(MOODS), array_position("chances", confidence).cast("int"))
    return scored.select(
        *comments.columns, mood.alias("mood"), confidence.alias("confidence")
    )


@job
def train_mood_model(
    workspace: Workspace, cutoff: datetime = training.CUTOFF
) -> JobResult:
    """Fit naive Bayes on labelled comments created before the cutoff, then classify all comments.

    Training takes a single pass. Features include bigrams, so that `far from poor` can be
    distinguished from `poor`.
    """
    is_labelled = col("label_mood").isin(MOODS)
    is_before_cutoff = (col("created_utc") > 0) & (
        col("created_utc") < int(cutoff.timestamp())
    )
    is_training = coalesce(
        is_labelled & is_before_cutoff & isnotnull("body"), lit(False)
    )
    comments = (
        workspace.input("forum_comments")
        .withColumn("used_for_training", is_training)
        .select("comment_id", "thread_id", "used_for_training", "body", "label_mood")
        .distinct()
    )
    fitted_model = fit_mood_model(comments.filter("used_for_training"))
    model = training.save_model(workspace, NAME, fitted_model)

    holdout_predictions = predict_moods(
        model, comments.filter(is_labelled & ~col("used_for_training"))
    )
    is_correct = (col("mood") == col("label_mood")).cast("int")
    metrics = measure(
        holdout_predictions, held_out=count("*"), accuracy=avg(is_correct)
    )
    return JobResult(predict_moods(model, comments).drop("body", "label_mood"), metrics)


def _vectorize_comments(comments: DataFrame) -> DataFrame:
    tokenized = comments.withColumn("words", extract_letter_tokens("body"))
    with_bigrams = NGram(inputCol="words", outputCol="pairs").transform(tokenized)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=HASH_BUCKETS
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", concat("words", "pairs"))
    )
