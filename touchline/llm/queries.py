"""Query entry points, each applying one operator to a full table in a data folder."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    size,
    sort_array,
)

from touchline.llm.alignment import (
    align_documents,
    group_listings,
    count_links,
    score_links,
)
from touchline.llm.corpus import filter_by_doc_ids, document_texts, read_table
from touchline.llm.decontamination import benchmark_overlap
from touchline.llm.fingerprints import fingerprint_documents
from touchline.llm.jaccard import find_similar_groups
from touchline.llm.language import fit_language_model, identify_languages
from touchline.llm.licenses import scan_licenses
from touchline.llm.packing import pack_documents
from touchline.llm.passages import find_similar_passages
from touchline.llm.prefix_trie import build_prefix_trie, with_end_digests
from touchline.llm.pseudo_likelihood import pseudo_likelihood
from touchline.llm.resampling import (
    fit_importance_model,
    gumbel_top_k,
    compute_importance_weights,
)
from touchline.llm.revisits import deduplicate, build_response_records, resolve_revisits
from touchline.llm.suffixes import find_repeated_spans
from touchline.llm.warc_files import read_archives, write_archives
from touchline.operators.frames import measure
from touchline.sources.scratch import new_scratch_path

# The `pages` table has no crawl timestamp.
UNKNOWN_CRAWL_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find spans of at least 50 words that occur more than once in the corpus."""
    return find_repeated_spans(read_table(spark, folder, "documents"))


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return find_similar_groups(read_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, license mention positions and maximum coverage.

    Phrase matches always have full coverage, so the best notice match is also reported separately.
    """

    def format_labels(findings_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{findings_col}.label")), ",")

    notice_fields = ("coverage", "label", "start_word", "end_word")
    sort_fields = ", ".join(f"found.{name}" for name in notice_fields)
    notices = "filter(findings, found -> NOT found.is_phrase)"
    best_notice = f"array_max(transform({notices}, found -> struct({sort_fields})))"
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.withColumn(
        "base", expr("filter(findings, found -> found.is_phrase)")
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start_word").alias("first_word"),
        array_max("base.start_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("findings").alias("labels"),
        coalesce(array_max("findings.coverage"), lit(0.0)).alias("score"),
        *(expr(f"{best_notice}.{name} AS notice_{name}") for name in notice_fields),
    )


def masked_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    return pseudo_likelihood(read_table(spark, folder, "documents"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(read_table(spark, folder, "documents"))
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's word 10-gram overlap with `benchmark` and the items it matches."""
    tables = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return benchmark_overlap(*tables).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return spans that are near duplicates of an earlier passage, along with their sources."""
    return find_similar_passages(read_table(spark, folder, "documents"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding a 20% `held_out` split from training."""
    documents = read_table(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and sample documents, targeting the high-quality, non-toxic ones in `labels`.

    The sampling fraction is the high-quality fraction of labelled documents, or 1 without labels.
    """
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").dropna(subset=["doc_id", "quality"])
    doc_labels = labels.groupBy("doc_id").agg(
        expr("bool_and(quality = 1) AS is_good"),
        expr("bool_or(toxic <=> 1) AS is_toxic"),
    )
    fraction = measure(doc_labels, share=expr("coalesce(avg(int(is_good)), 1)"))[
        "share"
    ]
    target = filter_by_doc_ids(
        document_texts(documents), doc_labels.filter("is_good AND NOT is_toxic")
    )
    model = fit_importance_model(target, documents)
    return gumbel_top_k(compute_importance_weights(documents, model), fraction)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's syncmer anchors and their positions."""
    return fingerprint_documents(read_table(spark, folder, "documents"))


def warc_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip `pages` through WARC files, deduplicating large payloads, and resolve revisits."""
    archive_path = new_scratch_path(spark)
    records = build_response_records(
        read_table(spark, folder, "pages"), UNKNOWN_CRAWL_TIME
    )
    write_archives(deduplicate(records), archive_path)
    return resolve_revisits(read_archives(spark, archive_path)).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score its links by frequency."""
    alignment = align_documents(read_table(spark, folder, "documents"))
    digest = expr("IF(n_groups = 0, '', sha2(groups, 256))")
    listings = group_listings(alignment).withColumn("groups", digest)
    scores = score_links(alignment, count_links(alignment))
    return listings.join(scores, "doc_id").selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        *scores.columns[1:],
        "groups AS groups_sha256",
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Build a trie of common `conversations` prefixes and report the savings from sharing them."""
    return with_end_digests(
        build_prefix_trie(read_table(spark, folder, "conversations"))
    )
