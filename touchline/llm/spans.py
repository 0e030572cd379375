"""Merge word spans and remove them from documents.

A span is a row of `doc_id`, `start_word` and `end_word`, zero-based and end-exclusive. Words are
delimited by ASCII whitespace.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    count_if,
    isnull,
    sort_array,
    struct,
    when,
)

from touchline.llm.arrays import raw_bytes
from touchline.llm.corpus import deduplicate_documents
from touchline.llm.words import NON_SPACE, split_words
from touchline.operators.joins import split_by_candidate_keys
from touchline.sources.scratch import materialize


def merge_spans(
    spans: DataFrame, *group_cols: str, **aggregations: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans with the same `doc_id` and `group_cols`.

    `aggregations` are additional aggregate expressions computed over each set of merged spans.
    """
    aggregations = {
        "start_word": F.min("start_word"),
        "end_word": F.max("end_word"),
        **aggregations,
    }
    window = Window.partitionBy("doc_id", *group_cols).orderBy("start_word", "end_word")
    previous_max_end = F.max("end_word").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start_word") > previous_max_end)
        .withColumn("number", count_if("after_gap").over(window))
        .groupBy("doc_id", *group_cols, "number")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .drop("number")
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each span and its trailing whitespace from the document text.

    All columns are preserved, and `n_chars`, if present, is recomputed for modified texts.
    Documents that lose all their words are dropped. Documents without spans are unchanged,
    including those with null or empty text.
    """
    bounds = sort_array(collect_set(array("start_word", "end_word"))).alias("cuts")
    spans_by_doc = materialize(spans.groupBy("doc_id").agg(bounds))
    candidates, unchanged = split_by_candidate_keys(
        deduplicate_documents(documents), spans_by_doc, "doc_id"
    )
    remove_spans_udf = arrow_udf(
        _remove_spans_from_texts, "string"
    ).asNondeterministic()
    updated_row = col("row").withField("text", col("rest"))
    if "n_chars" in documents.columns:
        length = F.length("rest").cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    updated = (
        candidates.select("doc_id", struct("*").alias("row"))
        .join(spans_by_doc, "doc_id", "left")
        .withColumn("rest", remove_spans_udf(col("row.text").cast("string"), "cuts"))
        .filter("cuts IS NULL OR rest != ''")
        .select(when(isnull("cuts"), col("row")).otherwise(updated_row).alias("row"))
    )
    return unchanged.union(updated.select("row.*"))


def _remove_spans_from_texts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    cleaned_texts = (
        spans and _remove_spans_from_text(texts.slice(row, 1), spans)
        for row, spans in enumerate(cuts.tolist())
    )
    return pa.array(cleaned_texts, pa.string())


def _remove_spans_from_text(text: pa.Array, spans: list[list[int]]) -> str:
    data, _ = raw_bytes(text)
    offsets = np.append(split_words(text, NON_SPACE).offsets, len(data))
    segments, cursor = [], 0
    for start, end in offsets.take(spans, mode="clip").tolist():
        segments.append(data[cursor:start])
        cursor = max(cursor, end)
    cleaned = b"".join(segments) + data[cursor:]
    return (cleaned if cursor < len(data) else cleaned.rstrip()).decode(
        errors="replace"
    )
