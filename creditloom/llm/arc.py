"""Reader for ARC files, the web archive format that preceded WARC.

A file starts with a ``filedesc:`` record whose block specifies the format version. Each record has
a version-specific header line ending in a length field, followed by a block of that length.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from creditloom.llm.archive_files import (
    MAX_LINE_BYTES,
    read_block,
    read_records,
    split_http,
)

# Old crawlers left spaces in URLs and content types, so match fields by pattern, not by delimiter.
_COMMON_FIELDS = (
    r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]{1,45}|-) (?P<archive_date>[0-9]{8,17})"
    r" (?P<content_type>.{0,255}?)"
)
_VERSION_2_FIELDS = r" (?P<result_code>[0-9]{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?:[0-9]+|-) \S+"
_LENGTH_FIELD = r" (?P<length>[0-9]{1,18})\r?\n"
_HEADER_LINES = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped ARC files (version 1 or 2) at a path or glob pattern.

    ``offset`` is in uncompressed bytes. Each block is split into ``http_head`` (empty for non-HTTP
    blocks) and ``payload``. Fields that are ``-`` or absent from the format version are null.
    A corrupt section yields one row with an ``error``, and parsing resumes at the next header line.
    After a decompression error, the rest of the file is skipped. Empty files yield no rows.
    """
    columns = (
        "offset bigint, version int, url string, ip string, archive_date string, "
        "content_type string, result_code string, checksum string, location string, "
        "http_head binary, payload binary"
    )
    return read_records(spark, path, _parse_arc_stream, columns)


def _parse_arc_stream(stream: BinaryIO) -> Iterator[dict]:
    version, in_corrupt_section = 1, False
    while line := stream.readline(MAX_LINE_BYTES):
        if line.isspace():
            continue
        block_start = stream.tell()
        record = _parse_record(stream, line.decode(errors="backslashreplace"), version)
        if "error" not in record or not in_corrupt_section:
            yield record | {"offset": block_start - len(line)}
        in_corrupt_section = "error" in record
        version = record.get("version", version)
        if in_corrupt_section and stream.tell() != block_start:
            stream.seek(block_start)


def _parse_record(stream: BinaryIO, line: str, version: int) -> dict:
    is_filedesc = line.startswith("filedesc:")
    if is_filedesc:
        header = _HEADER_LINES[2].fullmatch(line) or _HEADER_LINES[1].fullmatch(line)
    else:
        header = _HEADER_LINES[version].fullmatch(line)
    if not header:
        return {"error": f"not a header line of version {version}"}
    fields = {
        name: value
        for name, value in header.groupdict().items()
        if value not in ("-", "")
    }
    length = int(fields.pop("length"))
    block = read_block(stream, length)
    # Writers differ on whether the filedesc record's length includes its trailing newline.
    if len(block) < length or not (
        is_filedesc or stream.readline(2) in (b"\n", b"\r\n", b"")
    ):
        return fields | {"error": "block differs from its declared length"}
    if is_filedesc:
        if block[:2] not in (b"1 ", b"2 "):
            return fields | {"error": "unknown version"}
        version = int(block[:1])
    http_head, payload = split_http(block)
    return fields | {"version": version, "http_head": http_head, "payload": payload}
