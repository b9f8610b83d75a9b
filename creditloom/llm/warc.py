"""Read WARC files and convert ARC to WARC 1.1, deduplicating payloads as revisit records.

Python only frames and compresses records. Identifiers, timestamps, types, digests and headers are
column expressions, and only digests are shuffled to find duplicates.
"""

import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.arc import read_arc
from creditloom.llm.archive_files import (
    MAX_LINE_BYTES,
    read_block,
    read_records,
    split_http,
    write_records,
)
from creditloom.operators.skew import adaptive_skew_join
from creditloom.storage.scratch import materialize

# Maps each record column to its standard WARC header.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "payload_digest": "WARC-Payload-Digest",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_HEADER_TO_COLUMN = {
    header.lower().encode(): column for column, header in HEADERS.items()
}
_END_OF_RECORD = b"\r\n\r\n"


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    precedence: Column | None = None,
    compression_level: int = 6,
) -> DataFrame:
    """Convert the ARC files at ``source`` to ``.warc.gz`` files in the new directory ``target``.

    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one
    with the lowest ``precedence`` is kept, and the rest become revisits with only their HTTP
    headers. ``precedence`` is an expression over the output of :func:`to_warc_records` and
    defaults to the date. Nulls sort last, and ties go to the lower record id.

    Returns ``archive, offset, error`` for each read error.
    """
    records = to_warc_records(read_arc(spark, source))
    is_dedup_candidate = (F.col("record_type") == "response") & (
        F.length("payload") >= min_revisit_bytes
    )
    index = materialize(
        records.select(
            *("archive", "offset", "error", "record_id", "target_uri", "date"),
            F.when(is_dedup_candidate, F.col("payload_digest")).alias("payload_digest"),
            (F.col("date") if precedence is None else precedence).alias("precedence"),
        )
    )
    revisits = materialize(_find_revisits(index.filter(F.isnotnull("payload_digest"))))
    is_revisit = F.isnotnull("refers_to")
    output_records = records.filter(F.isnull("error")).join(
        revisits, "record_id", "left"
    )
    output_records = output_records.withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise(
                F.col("record_type")
            ),
            "profile": F.when(is_revisit, REVISIT_PROFILE),
            "payload": F.when(is_revisit, b"").otherwise(F.col("payload")),
        }
    )
    write_records(_serialize(output_records), target, ".warc.gz", compression_level)
    return index.filter(F.isnotnull("error")).select("archive", "offset", "error")


def to_warc_records(arc_records: DataFrame) -> DataFrame:
    """Convert each row from :func:`creditloom.llm.arc.read_arc` to a WARC record.

    ARC file headers become ``warcinfo``, HTTP and DNS responses become ``response``, and all other
    records become ``resource``. The id is a name-based UUID of the archive path and offset, so it
    is stable across runs. Short dates are zero-padded, invalid dates become ``UNKNOWN_DATE``, and
    missing URLs become ``about:blank``.
    """
    is_http = F.length("http_head") > 0
    is_file_header = F.coalesce(F.col("url").startswith("filedesc:"), F.lit(False))
    record_type = (
        F.when(is_file_header, "warcinfo")
        .when(is_http | F.col("url").startswith("dns:"), "response")
        .otherwise("resource")
    )
    declared_type = F.regexp_replace(
        F.nullif("content_type", F.lit("no-type")), r"\p{Cntrl}", ""
    )
    content_type = F.when(is_http, "application/http; msgtype=response").otherwise(
        F.coalesce(declared_type, F.lit("application/octet-stream"))
    )
    uri = F.replace(F.regexp_replace("url", r"\p{Cntrl}", ""), F.lit(" "), F.lit("%20"))
    return arc_records.select(
        *("archive", "offset", "error", "http_head", "payload"),
        record_type.alias("record_type"),
        _record_id(F.format_string("%s#%d", "archive", "offset")).alias("record_id"),
        _to_iso_date(F.col("archive_date")).alias("date"),
        F.when(~is_file_header, F.coalesce(uri, F.lit("about:blank"))).alias(
            "target_uri"
        ),
        F.when(~is_file_header, F.nullif("ip", F.lit("0.0.0.0"))).alias("ip"),
        content_type.alias("content_type"),
        _sha1_digest(F.col("payload")).alias("payload_digest"),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into the ``HEADERS`` columns, ``http_head`` and ``payload``.

    Missing headers are null. Corrupt data produces one row with an ``error``, and parsing resumes
    at the next record. Empty files produce no rows.
    """
    header_schema = ", ".join(f"{column} string" for column in HEADERS)
    return read_records(
        spark,
        path,
        _parse_records,
        f"{header_schema}, http_head binary, payload binary",
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    sort_key = F.struct(
        F.isnull("precedence"), "precedence", "record_id", "target_uri", "date"
    )
    originals = (
        index.groupBy("payload_digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        adaptive_skew_join(
            index.select("payload_digest", "record_id"), originals, "payload_digest"
        )
        .filter(F.col("record_id") != F.col("original.record_id"))
        .select(
            "record_id",
            F.col("original.record_id").alias("refers_to"),
            F.col("original.target_uri").alias("refers_to_uri"),
            F.col("original.date").alias("refers_to_date"),
        )
    )


def _serialize(records: DataFrame) -> DataFrame:
    block = F.concat("http_head", "payload")
    with_headers = records.withColumns(
        {
            "payload_digest": F.when(
                F.col("record_type") != "warcinfo", F.col("payload_digest")
            ),
            "block_digest": _sha1_digest(block),
            "content_length": F.length(block).cast("string"),
        }
    )
    header_lines = [
        F.concat(F.lit(f"{header}: "), column) for column, header in HEADERS.items()
    ]
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit("\r\n"))
    return with_headers.select(
        F.concat(warc_header.cast("binary"), block, F.lit(_END_OF_RECORD)).alias("raw")
    )


def _record_id(name: Column) -> Column:
    """Return the version 5 UUID of a URL (RFC 9562) as a URN in angle brackets."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.regexp_replace(
        F.overlay(digest, variant, 17),
        "(.{8})(.{4}).(.{3})(.{4})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-$4-$5>",
    )


def _to_iso_date(archive_date: Column) -> Column:
    digits = F.rpad(archive_date, 14, "0")
    iso_date = F.regexp_replace(
        digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    return F.when(F.isnotnull(iso_date.try_cast("timestamp")), iso_date).otherwise(
        UNKNOWN_DATE
    )


def _sha1_digest(content: Column) -> Column:
    """Return ``sha1:`` followed by the Base32 digest (RFC 4648), encoded 40 bits at a time."""
    groups = F.regexp_extract_all(F.sha1(content), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda x: F.lpad(F.conv(x, 16, 32), 8, "0")), ""
    )
    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.concat(F.lit("sha1:"), F.translate(digits, *alphabets))


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    in_corrupt_region = False
    while line := stream.readline(MAX_LINE_BYTES):
        if line.startswith(b"WARC/"):
            record = _parse_record(stream)
            in_corrupt_region = "error" in record
            yield record
        elif not (in_corrupt_region or line.isspace()):
            in_corrupt_region = True
            yield {"error": "not the start of a record"}


def _parse_record(stream: BinaryIO) -> dict:
    record = {}
    while line := stream.readline().strip():
        header, _, value = line.partition(b":")
        if column := _HEADER_TO_COLUMN.get(header.lower()):
            record[column] = value.strip().decode(errors="backslashreplace")
    content_length = record.get("content_length", "")
    if not (content_length.isdecimal() and len(content_length) <= 18):
        return record | {"error": "no declared length"}
    block_start = stream.tell()
    block = read_block(stream, int(content_length))
    if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
        stream.seek(block_start)
        return record | {"error": "block differs from its declared length"}
    is_http = record.get("content_type", "").startswith("application/http")
    http_head, payload = split_http(block) if is_http else (b"", block)
    return record | {"http_head": http_head, "payload": payload}
