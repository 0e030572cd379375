"""Deduplicate crawl payloads using WARC revisit records, and resolve revisits to their originals.

Records follow `warc_format.RECORD_SCHEMA`; `warc_files` reads and writes them. The record that
keeps a payload is chosen from headers only, shuffled by payload digest. This is an aggregation, so
even a page duplicated across a third of the crawl shuffles only one row per task.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    first,
    format_string,
    length,
    lit,
    md5,
    raise_error,
    regexp_replace,
    sha1,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from touchline.llm.corpus import document_texts
from touchline.llm.warc_files import read_archives, write_archives
from touchline.llm.warc_format import HTTP_RESPONSE, RECORD_SCHEMA, RESPONSE, REVISIT
from touchline.operators.joins import salted_lookup_join, split_by_candidate_keys
from touchline.sources.scratch import materialize, materialize_with_metrics

# Below this size, the revisit header overhead roughly cancels out the savings.
MIN_PAYLOAD_BYTES = 1000

_REFERENCE_COLUMNS = {
    "refers_to": "record_id",
    "refers_to_url": "url",
    "refers_to_date": "date",
}
_HEADER_COLUMNS = [
    "record_id",
    "record_type",
    "page_id",
    "url",
    "date",
    "payload_digest",
    "refers_to",
]

# Among responses with identical payloads, the one that sorts highest by these is the original.
_PRECEDENCE_COLUMNS = ["page_id", "date", "record_id", "url"]


def build_response_records(pages: DataFrame, crawled_at: datetime) -> DataFrame:
    """Build one response record per `page_id`, with its full UTF-8 `html` as the payload.

    Null html becomes an empty payload, and a missing `url` defaults to a URN based on the page id.
    Characters that are unsafe in a header are percent-encoded. Rows with a null id are dropped,
    duplicate ids keep the maximum html, other columns are ignored, and empty input returns no
    records.
    """
    unique_pages = document_texts(
        pages.selectExpr("page_id AS doc_id", "html AS text", "url"), "url"
    )
    date = lit(f"{crawled_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    payload = coalesce("text", lit("")).cast("binary")
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    fallback_urn = concat(lit("urn:page:"), "doc_id")
    columns = {
        "record_type": lit(RESPONSE),
        "record_id": _name_based_urn(concat_ws(" ", "doc_id", date, "url")),
        "date": date,
        "url": when(col("url") != "", _escape_url(col("url"))).otherwise(fallback_urn),
        "page_id": col("doc_id"),
        "content_type": lit(HTTP_RESPONSE),
        "payload_digest": sha1(payload),
        "http_head": format_string(header_template, length(payload)).cast("binary"),
        "payload": payload,
    }
    null_string = lit(None).cast("string")
    return unique_pages.select(
        *(columns.get(name, null_string).alias(name) for name in RECORD_SCHEMA.names)
    )


def deduplicate(records: DataFrame, min_bytes: int = MIN_PAYLOAD_BYTES) -> DataFrame:
    """Convert responses with duplicate payloads of at least `min_bytes` to revisit records.

    The original is the response with the highest page id, then the latest date, then the highest
    record id. The others become revisits of it and keep their HTTP headers. Existing revisits are
    also updated to reference it, so no revisit refers to another revisit. Payloads are compared by
    SHA-1, length and a second hash, since SHA-1 collisions can be crafted. Duplicate rows of the
    same record are all treated identically.
    """
    records = records.select(*RECORD_SCHEMA.names).withColumn("key", _record_key())
    updates, metrics = materialize_with_metrics(
        _find_reference_updates(records, min_bytes), count=count("*")
    )
    if not metrics["count"]:
        return records.drop("key")
    candidates, unchanged = split_by_candidate_keys(records, updates, "key")
    needs_update = col("original").isNotNull()
    revisit_columns = {
        "record_type": lit(REVISIT),
        "payload": lit(b""),
        **{name: col("original")[field] for name, field in _REFERENCE_COLUMNS.items()},
    }
    updated = candidates.join(updates, ["key", "payload_digest"], "left").withColumns(
        {
            name: when(needs_update, value).otherwise(col(name))
            for name, value in revisit_columns.items()
        }
    )
    return unchanged.select(*RECORD_SCHEMA.names).union(
        updated.select(*RECORD_SCHEMA.names)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return response and revisit headers, with the full payload size as `payload_bytes`.

    Revisits also get the `original_id` and `original_page_id` of the response that stores their
    payload: the referenced response, falling back to the highest-precedence one with the same
    digest. All three columns are null if no response matches. Other record types are dropped.
    """
    headers = _select_headers(records)
    responses = headers.filter(col("record_type") == RESPONSE)
    original = F.max(struct(*_PRECEDENCE_COLUMNS, "payload_bytes"))
    by_reference = responses.groupBy(
        "payload_digest", col("record_id").alias("refers_to")
    )
    resolved = (
        headers.filter(col("record_type") == REVISIT)
        .transform(_left_join_lookup, by_reference.agg(original.alias("named")))
        .transform(
            _left_join_lookup,
            responses.groupBy("payload_digest").agg(original.alias("preferred")),
        )
        .withColumn("original", coalesce("named", "preferred"))
        .selectExpr(
            *_HEADER_COLUMNS,
            "original.payload_bytes",
            "original.record_id AS original_id",
            "original.page_id AS original_page_id",
        )
    )
    unchanged = responses.select(*_HEADER_COLUMNS, "payload_bytes")
    return resolved.unionByName(unchanged, allowMissingColumns=True)


def restore_payloads(records: DataFrame) -> DataFrame:
    """Add the full `payload` to the output of `resolve_revisits`; null for orphaned revisits."""
    payloads = (
        records.filter(col("record_type") == RESPONSE)
        .groupBy("payload_digest", col("record_id").alias("holder"))
        .agg(first("payload").alias("payload"))
    )
    payload_record_id = expr(f"IF(record_type = '{RESPONSE}', record_id, original_id)")
    resolved = materialize(resolve_revisits(records))
    restored = _left_join_lookup(
        resolved.withColumn("holder", payload_record_id), payloads
    )
    return restored.select(*resolved.columns, "payload")


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = MIN_PAYLOAD_BYTES
) -> DataFrame:
    """Deduplicate payloads in the `source` archives, write to `target` and return its index.

    A corrupt archive or digest mismatch fails the job, since new headers would hide the corruption.
    """
    corruption_error = raise_error(concat(lit("Damaged archive: "), "archive"))
    records = read_archives(spark, source).filter(
        when(col("is_intact"), True).otherwise(corruption_error)
    )
    return write_archives(deduplicate(records, min_bytes), target)


def _select_headers(records: DataFrame, *extra_cols: Column | str) -> DataFrame:
    payload_bytes = length("payload").cast("long").alias("payload_bytes")
    filtered = records.filter(col("record_type").isin(RESPONSE, REVISIT))
    return materialize(filtered.select(*_HEADER_COLUMNS, payload_bytes, *extra_cols))


def _find_reference_updates(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `key` and digest of each record to update, and the `original` to reference."""
    checksum = xxhash64("payload", length("payload")).alias("checksum")
    headers = _select_headers(records, "key", checksum)
    is_response = col("record_type") == RESPONSE
    eligible = headers.filter(~is_response | (col("payload_bytes") >= min_bytes))
    preferred = F.max(
        when(is_response, struct(*_PRECEDENCE_COLUMNS, "key", "checksum"))
    )
    originals = (
        eligible.groupBy("payload_digest")
        .agg(preferred.alias("original"), count("*").alias("holders"))
        .filter("holders > 1 AND original IS NOT NULL")
    )
    is_duplicate = expr("key != original.key AND checksum = original.checksum")
    has_stale_reference = expr(
        "original IS NOT NULL AND NOT refers_to <=> original.record_id"
    )
    joined = _left_join_lookup(eligible, originals.drop("holders"))
    updates = joined.filter(
        when(is_response, is_duplicate).otherwise(has_stale_reference)
    )
    return updates.select("key", "payload_digest", "original").distinct()


def _left_join_lookup(headers: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join the last column of `answers`, whose other columns must form a unique join key."""
    return salted_lookup_join(headers, answers, answers.columns[:-1], _record_key())


def _record_key() -> Column:
    return xxhash64(to_json(struct("record_type", *_PRECEDENCE_COLUMNS)))


def _name_based_urn(name: Column) -> Column:
    """Build a version 3 UUID URN. A random UUID would change on task retry."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _escape_url(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7F]"

    def escape(character: Column) -> Column:
        encoded = format_string("%%%02X", F.ascii(character))
        return when(character.rlike(unsafe_pattern), encoded).otherwise(character)

    escaped = array_join(transform(split(url, ""), escape), "")
    return when(url.rlike(unsafe_pattern), escaped).otherwise(url)
