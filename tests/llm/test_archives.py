"""Tests for ARC to WARC conversion. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import random
import uuid
import zlib
from pathlib import Path

import pytest

from creditloom.llm.arc import read_arc
from creditloom.llm.warc import REVISIT_PROFILE, UNKNOWN_DATE, convert_arc, read_warc

HTTP_HEAD = b"HTTP/1.0 200 OK\r\nServer: old\r\n\r\n"
PAGE = "<p>größer</p>".encode()
RECORD_LIKE_PAYLOAD = (
    b"\nhttp://x/ 1.1.1.1 19990101000000 a/b 3\nabc\n\r\n\r\nWARC/1.1\r\n\xff\x00"
)
LARGE_PAYLOAD = random.Random(0).randbytes(1 << 10) * (17 << 10)


def record(header: str, block: bytes, length: int | None = None) -> bytes:
    return (
        f"{header} {len(block) if length is None else length}\n".encode()
        + block
        + b"\n"
    )


ARC_V1_RECORDS = [
    record(
        "filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
        b"1 0 Crawler\nURL ...\n",
    ),
    record(
        "http://a.example/a page 10.0.0.1 19961104142103 text/html", HTTP_HEAD + PAGE
    ),
    record(
        "http://a.example/raw 10.0.0.1 199611041421 no-type",
        HTTP_HEAD + RECORD_LIKE_PAYLOAD,
    ),
    record(
        "dns:a.example 10.0.0.53 19960230000000 text/dns", b"a.example. 1 IN A 10.0.0.1"
    ),
    record("ftp://a.example/f 10.0.0.1 19961104142104 text/plain; charset=x", PAGE),
    record("http://a.example/tiny 10.0.0.1 19961104142105 text/html", HTTP_HEAD),
    record("http://a.example/tiny2 10.0.0.1 19961104142105 text/html", HTTP_HEAD),
]
ARC_V2_RECORDS = [
    record(
        "filedesc://two.arc 0.0.0.0 19960923142103 text/plain 200 - - 0 two.arc",
        b"2 0 C\n",
    ),
    record(
        "http://b.example/ 10.0.0.2 19950101000000 text/html 302 c0ffee /new 9 t",
        HTTP_HEAD + PAGE,
    ),
    record(
        "http://b.example/big 10.0.0.2 19950101000001 a/b 200 - - 99 two",
        HTTP_HEAD + LARGE_PAYLOAD,
    ),
]
CORRUPT_RECORDS = [
    ARC_V1_RECORDS[0],
    b"junk\nmore junk\n",
    record("http://c.example/1 10.0.0.3 19970101000000 text/html", HTTP_HEAD + b"one"),
    record(
        "http://c.example/lost 10.0.0.3 19970101000000 text/html",
        HTTP_HEAD,
        length=10**15,
    ),
    record("http://c.example/2 10.0.0.3 19970101000000 text/html", HTTP_HEAD + b"two"),
]


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    arc_dir = tmp_path_factory.mktemp("arc")
    (arc_dir / "one.arc").write_bytes(b"".join(ARC_V1_RECORDS))
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    (arc_dir / "cut.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [*CORRUPT_RECORDS, b""]))[:-6]
    )
    (arc_dir / "empty.arc").touch()
    return str(arc_dir)


@pytest.fixture(scope="module")
def conversion(spark, source, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("warc") / "converted")
    errors = convert_arc(spark, source, target, min_revisit_bytes=1).collect()
    return target, errors, read_warc(spark, target).collect()


@pytest.fixture(scope="module")
def by_uri(conversion):
    return {row.target_uri: row for row in conversion[2]}


def test_read_arc_parses_version_specific_fields(spark, source):
    records = {
        row.url: row for row in read_arc(spark, source).drop("payload").collect()
    }
    fields = (
        "version",
        "offset",
        "content_type",
        "result_code",
        "checksum",
        "location",
    )
    v1_record = records["http://a.example/a page"]
    v2_record = records["http://b.example/"]
    assert [v1_record[name] for name in fields] == [
        1,
        len(ARC_V1_RECORDS[0]),
        "text/html",
        *[None] * 3,
    ]
    assert [v2_record[name] for name in fields][2:] == [
        "text/html",
        "302",
        "c0ffee",
        "/new",
    ]


def test_conversion_preserves_types_dates_and_payloads(by_uri):
    expected = {
        "http://a.example/raw": (
            "response",
            "1996-11-04T14:21:00Z",
            RECORD_LIKE_PAYLOAD,
        ),
        "dns:a.example": ("response", UNKNOWN_DATE, b"a.example. 1 IN A 10.0.0.1"),
        "ftp://a.example/f": ("resource", "1996-11-04T14:21:04Z", PAGE),
        "http://a.example/tiny": ("response", "1996-11-04T14:21:05Z", b""),
        "http://a.example/tiny2": ("response", "1996-11-04T14:21:05Z", b""),
        "http://b.example/big": ("response", "1995-01-01T00:00:01Z", LARGE_PAYLOAD),
    }
    for uri, (record_type, date, payload) in expected.items():
        row = by_uri[uri]
        assert (row.record_type, row.date) == (record_type, date)
        assert row.payload_digest == digest(row.payload) == digest(payload)
        assert row.block_digest == digest(row.http_head + payload)
    assert by_uri[None].record_type == "warcinfo"


def test_duplicate_payload_becomes_revisit_of_earliest_record(by_uri):
    original = by_uri["http://b.example/"]
    revisit = by_uri["http://a.example/a%20page"]
    assert (original.record_type, original.payload, original.refers_to) == (
        "response",
        PAGE,
        None,
    )
    assert (revisit.record_type, revisit.http_head, revisit.payload) == (
        "revisit",
        HTTP_HEAD,
        b"",
    )
    assert (revisit.refers_to, revisit.refers_to_date) == (
        original.record_id,
        original.date,
    )
    assert (revisit.profile, revisit.payload_digest) == (REVISIT_PROFILE, digest(PAGE))


def test_record_id_is_uuid5_of_path_and_offset(source, by_uri):
    location = f"file:{source}/two.arc.gz#{len(ARC_V2_RECORDS[0])}"
    assert (
        by_uri["http://b.example/"].record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, location).urn}>"
    )


def test_conversion_reports_corruption_and_keeps_valid_records(conversion, by_uri):
    assert sorted(row.error for row in conversion[1]) == [
        "block differs from its declared length",
        "damaged compression",
        "not a header line of version 1",
    ]
    assert [by_uri[f"http://c.example/{page}"].payload for page in (1, 2)] == [
        b"one",
        b"two",
    ]


def test_output_files_contain_only_per_record_gzip_members(conversion):
    target, _, records = conversion
    members = []
    for path in Path(target).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    # The record larger than 16 MiB spans two gzip members.
    assert len(members) == len(records) + 1
    assert sum(
        member.startswith(b"WARC/1.1\r\nWARC-Type: ") for member in members
    ) == len(records)


def test_read_warc_continues_after_corrupt_record(spark, tmp_path):
    valid_record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    (tmp_path / "a.warc").write_bytes(
        valid_record.replace(b": 2", b": 30") + valid_record
    )
    rows = read_warc(spark, str(tmp_path)).select("payload", "error").collect()
    assert rows == [(None, "block differs from its declared length"), (b"ok", None)]


def test_empty_source_directory_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).isEmpty()
    assert read_warc(spark, str(tmp_path / "warc")).isEmpty()
