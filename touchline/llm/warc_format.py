"""Serialization and parsing of WARC 1.1 (ISO 28500) records."""

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa

RESPONSE, REVISIT = "response", "revisit"
UNREADABLE = "unreadable"

# Maps each column stored in the record header to its WARC field name.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORD_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_FIELDS, pa.string())
    | {"page_id": pa.int64(), "other_fields": pa.string()}
    | {"http_head": pa.binary(), "payload": pa.binary()}
)

_LINE_END, _BLANK_LINE = "\r\n", b"\r\n\r\n"
_FIELD_TO_COLUMN = {name.lower(): column for column, name in HEADER_FIELDS.items()}
_MAX_LINE_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def serialize(record: dict) -> bytes:
    """Serialize a record, recomputing the content length and block digest in its header."""
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {name: record[column] for column, name in HEADER_FIELDS.items()}
    if record["payload_digest"]:
        fields["WARC-Payload-Digest"] = _format_sha1_digest(
            bytes.fromhex(record["payload_digest"])
        )
    other_fields = (
        record["other_fields"].split(_LINE_END) if record["other_fields"] else []
    )
    has_profile = any(line.lower().startswith("warc-profile:") for line in other_fields)
    if record["record_type"] == REVISIT and not has_profile:
        fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Block-Digest"] = _format_sha1_digest(hashlib.sha1(block).digest())
    fields["Content-Length"] = len(block)
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = _LINE_END.join(["WARC/1.1", *lines, *other_fields])
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def parse(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of an uncompressed archive, verifying their digests to set `is_intact`.

    `payload_digest` is recomputed for response records; other records keep the declared value.
    """
    while version := stream.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise CorruptArchiveError("A record does not begin with a version line.")
        record, length, block_digest = _parse_header(stream)
        block = stream.read(length)
        if len(block) < length:
            raise CorruptArchiveError("The archive ends inside a record.")
        is_http = (record.get("content_type") or "").startswith("application/http")
        payload_start = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
        is_intact = block_digest in (None, hashlib.sha1(block).hexdigest())
        digest = _parse_sha1_digest(record.get("payload_digest"))
        if record.get("record_type") == RESPONSE:
            declared_digest = digest
            digest = hashlib.sha1(block[payload_start:]).hexdigest()
            is_intact &= declared_digest in (None, digest)
        yield record | {
            "page_id": _parse_non_negative_int(record.get("page_id")),
            "payload_digest": digest,
            "http_head": block[:payload_start],
            "payload": block[payload_start:],
            "is_intact": is_intact,
        }


def _parse_header(stream: BinaryIO) -> tuple[dict, int, str | None]:
    """Parse a record header into its columns, declared content length and block digest."""
    lines = []
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .decode(errors="replace")
        .rstrip(_LINE_END)
    ):
        if line[0] in " \t" and lines:
            lines[-1] += " " + line.lstrip(" \t")
        else:
            lines.append(line)
    record = {}
    block_fields = dict.fromkeys(["content-length", "warc-block-digest"])
    other_fields = []
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        if name in _FIELD_TO_COLUMN:
            record[_FIELD_TO_COLUMN[name]] = value
        elif name in block_fields:
            block_fields[name] = value
        else:
            other_fields.append(line)
    length = _parse_non_negative_int(block_fields["content-length"])
    if length is None or length < 0:
        raise CorruptArchiveError("A record does not state its length.")
    record["other_fields"] = _LINE_END.join(other_fields)
    return record, length, _parse_sha1_digest(block_fields["warc-block-digest"])


def _parse_non_negative_int(text: str | None) -> int | None:
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


def _format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def _parse_sha1_digest(labelled_digest: str | None) -> str | None:
    """Parse a labelled base32 or hex SHA-1 digest into hex. Return None for any other format."""
    match = re.fullmatch(
        r"sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", (labelled_digest or "").lower()
    )
    return match and (match[2] or base64.b32decode(match[1].upper()).hex())
