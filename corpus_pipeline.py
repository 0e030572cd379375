"""Five-stage pipeline that turns a directory's `documents` table into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema.
Every stage drops rows with a null `doc_id`, deduplicates by `doc_id`, and returns an empty result
for empty input. Each text is processed in full by a single worker regardless of its length, which
requires memory of several tens of times the text size.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.corpus import read_table
from touchline.llm.decontamination import drop_contaminated
from touchline.llm.jaccard import drop_near_duplicates
from touchline.llm.language import fit_language_model, filter_by_language_score
from touchline.llm.packing import pack_documents
from touchline.llm.passages import remove_similar_passages
from touchline.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier on the `lang` labels and drop documents that clearly match no language.

    Texts that are null, empty or have no letters are dropped; a null label alone does not drop a
    row. A text tied between two languages is kept only if every other language scores zero.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's lowest id and all texts with no words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates of earlier passages and drop any documents left empty as a result.

    The first occurrence by id and position is kept. Null, empty and short texts are unchanged.
    """
    return remove_similar_passages(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item or contain a shorter
    item in full. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return all document chunks with their token ids and positions in 2048-token sequences.

    A null or empty text becomes one end-of-document token; a text longer than a sequence is split.
    Documents of equal length are packed in read order.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
