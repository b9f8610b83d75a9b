"""Shared I/O for ARC and WARC files: length-prefixed blocks, one gzip member per record.

All file I/O goes through Spark, so any file system it supports works and output from failed tasks
is never visible. A read task holds the raw file in memory, which is fine for a typical 100 MB ARC
file, and decompresses one record at a time.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.storage import files

MAX_LINE_BYTES = 1 << 20

_BATCH_BYTES = 8 << 20
_MAX_MEMBER_BYTES = (1 << 24) - 1
_BLANK_LINE = re.compile(rb"\n\r?\n")
_COMPRESSION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

Parser = Callable[[BinaryIO], Iterator[dict]]


def read_records(
    spark: SparkSession, path: str, parse: Parser, columns: str
) -> DataFrame:
    """Read one row per record, with its ``archive`` path, parsed ``columns`` and any ``error``."""
    schema = StructType.fromDDL(f"archive string, {columns}, error string")
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(
        partial(_parse_files, parse, to_arrow_schema(schema)), schema
    )


def write_records(records: DataFrame, output_dir: str, suffix: str, level: int) -> None:
    """Write a single binary column as gzip members to a new directory, one file per partition.

    A gzip member holding less than 16 MiB ends in a zero byte. That byte is stripped here and
    restored by Spark's text writer as the line separator, so the files contain only gzip members.
    """
    members = records.mapInArrow(partial(_compress_batches, level), "member binary")
    members.select(F.col("member").cast("string")).write.text(
        output_dir, "none", lineSep="\0"
    )
    spark = records.sparkSession
    for name in files.glob_names(spark, f"{output_dir}/part-*.txt"):
        files.rename(
            spark,
            f"{output_dir}/{name}",
            f"{output_dir}/{name.removesuffix('.txt')}{suffix}",
        )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    chunks = []
    with suppress(*_COMPRESSION_ERRORS):
        while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
            chunks.append(chunk)
            length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP status line and headers (empty if not HTTP) and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _BLANK_LINE.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def _parse_files(
    parse: Parser, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for record in _parse_file(parse, content.as_py()):
                rows.append(record | {"archive": path})
                buffered_bytes += 1024 + len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_file(parse: Parser, content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    try:
        yield from parse(
            gzip.GzipFile(fileobj=stream) if content[:2] == b"\x1f\x8b" else stream
        )
    except _COMPRESSION_ERRORS:
        yield {"error": "damaged compression"}


def _compress_batches(
    level: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compress_record(record: pa.Buffer) -> bytes:
        chunks = (
            record[i : i + _MAX_MEMBER_BYTES]
            for i in range(0, len(record), _MAX_MEMBER_BYTES)
        )
        return b"".join(zlib.compress(chunk, level, wbits=31) for chunk in chunks)[:-1]

    for batch in batches:
        compressed = [compress_record(record.as_buffer()) for record in batch.column(0)]
        yield pa.record_batch({"member": pa.array(compressed, pa.binary())})
