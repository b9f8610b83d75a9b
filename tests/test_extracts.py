"""Test parsing and cleaning of delimited extract files. All input lines are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from creditloom import Bank
from creditloom.operators.frames import literal_frame
from creditloom.schemas import source_schema
from creditloom.sources.archive import write_extract_files
from creditloom.sources.extracts import read_fields
from tests.helpers import row_counts

CLEANING_CASES = {
    "account": {
        '1;2;"POPLATEK TYDNE";930101': (1, 2, "monthly", date(1993, 1, 1)),
        '2;?;"OTHER";691231': (2, 0, "aftertrx", date(2069, 12, 31)),
        "3;;;930231": (3, None, "aftertrx", None),
    },
    "client": {
        '1;"716213";4': (1, "f", date(1971, 12, 13), 4),
        '2;""': (2, "m", None, None),
    },
    "disp": {'1;2;3;"OWNER"': (1, 2, 3, "OWNER"), '1;2;3;"A;B"': (1, 2, 3, "A")},
    "card": {
        '1;2;"gold; ""plus""";950601 00:00:00;x': (
            1,
            2,
            'gold; "plus"',
            date(1995, 6, 1),
        )
    },
    "order": {
        '1;2;"AB";"00123";1.005;"UVER"': (1, 2, "AB", "123", Decimal("1.01"), "loan"),
        '2;2;"";"x";1;"SIPO X"': (2, 2, "", None, 1, "household X"),
        '3;2;;;;" "': (3, 2, None, None, None, ""),
        '4;2;;;;"Z"': (4, 2, None, None, None, None),
    },
    "loan": {
        '1;2;700101;99;12;8.333;"B"': (
            1,
            2,
            date(1970, 1, 1),
            99,
            12,
            Decimal("8.33"),
            "B",
        )
    },
    "trans": {
        '1;2;;"PRIJEM";"";700.50;-700.50;"UVER";"";': (
            (1, 2, None, "deposit", None, 701, -701, "loanpmt", None, None)
        ),
        '2;2;;"VYDAJ";"VYBER KARTOU";?;-0.40;" ";"AB";"0"': (
            (2, 2, None, "withdrawal", "ccwithdrawal", 0, 0, None, "AB", "0")
        ),
    },
    "district": {
        '1;"Plzeň";"west";1.5;;;;;;3.125; 9 ;?': (
            (1, "Plzeň", "west", 2, *[None] * 5, Decimal("3.13"), 9, 0, *[None] * 4)
        )
    },
}


def write_extract_file(path: Path, lines, line_ending="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        "".join(line + line_ending for line in ["header", *lines]).encode()
    )


@pytest.mark.parametrize("kind", CLEANING_CASES)
def test_lf_and_crlf_files_produce_same_cleaned_rows(spark, tmp_path, kind):
    cases = CLEANING_CASES[kind]
    write_extract_file(tmp_path / f"{kind}.asc", cases)
    write_extract_file(tmp_path / kind / "more.txt", ["", *cases], "\r\n")
    cleaned_df = Bank.from_extracts(spark, str(tmp_path)).table(kind)
    assert row_counts(cleaned_df) == dict.fromkeys(cases.values(), 2)


def test_corrected_mode_keeps_weekly_frequency_and_nulls_blank_or_invalid_values(
    spark, tmp_path
):
    write_extract_file(tmp_path / "account.asc", ['1;?;"POPLATEK TYDNE"'])
    write_extract_file(tmp_path / "order.asc", ['3;2;;;;" "'])
    bank = Bank.from_extracts(spark, str(tmp_path), corrected=True)
    assert bank.account.collect() == [(1, None, "weekly", None)]
    assert bank.order.first().k_symbol is None


def test_only_line_feed_terminates_a_line(spark, tmp_path):
    write_extract_file(tmp_path / "disp.asc", ["#1;a\rb; c ;d\r\r", '"unclosed;\\;x'])
    assert read_fields(spark, str(tmp_path), "disp").collect() == [
        ("#1", "a\rb", " c ", "d\r"),
        ('"unclosed', "\\", "x", None),
    ]


def test_semicolon_is_only_special_character_when_quoting_is_disabled(spark, tmp_path):
    chars = [chr(code) for code in range(128) if chr(code) not in "\n\r;"]
    write_extract_file(
        tmp_path / "disp.asc", [f"{char}a{char};{char * 2}" for char in chars]
    )
    fields_df = read_fields(spark, str(tmp_path), "disp")
    assert fields_df.collect() == [
        (f"{char}a{char}", char * 2, None, None) for char in chars
    ]


def test_long_field_is_not_truncated(spark, tmp_path):
    value = 'ž;"' * 100_000
    write_extract_file(
        tmp_path / "card.asc", ['1;2;"' + value.replace('"', '""') + '";x']
    )
    assert read_fields(spark, str(tmp_path), "card").collect() == [
        ("1", "2", value, "x")
    ]


def test_multi_partition_read_drops_only_the_header(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    write_extract_file(
        tmp_path / "disp.asc", [f"{i};1;1;x" for i in range(1000)], "\r\n"
    )
    fields_df = read_fields(spark, str(tmp_path), "disp")
    assert fields_df.rdd.getNumPartitions() > 4
    assert sorted(int(row.disp_id) for row in fields_df.collect()) == list(range(1000))


def test_missing_extract_is_empty_but_missing_directory_raises(spark, tmp_path):
    assert read_fields(spark, str(tmp_path), "loan").isEmpty()
    with pytest.raises(FileNotFoundError):
        read_fields(spark, str(tmp_path / "mistyped"), "loan")


def test_archive_restore_splits_long_files_and_repeats_header(spark, tmp_path):
    lines = [
        ("a", line_number, "disp", f"{line_number}\r")
        for line_number in range(6, 0, -1)
    ]
    lines += [("blank header", 1, "disp", "\r"), ("blank header", 2, "disp", "7")]
    archive_df = literal_frame(spark, lines, source_schema("extract_lines"))
    write_extract_files(archive_df, str(tmp_path / "files"), lines_per_piece=2)
    assert sorted(path.read_bytes() for path in tmp_path.rglob("part-*")) == [
        b"\r\n7\n",
        b"1\r\n2\r\n3\r\n",
        b"1\r\n4\r\n5\r\n",
        b"1\r\n6\r\n",
    ]


@pytest.mark.parametrize("first_line", [b"\n", b"\r\n", b"  \n\n"])
def test_blank_first_line_is_treated_as_header(spark, tmp_path, configure, first_line):
    configure({"spark.sql.files.maxPartitionBytes": 16})
    (tmp_path / "disp_1.asc").write_bytes(
        first_line + b"1;1;1;OWNER\n\n\n\n\n\n2;2;2;OWNER\n"
    )
    (tmp_path / "disp_2 b.asc").write_bytes(first_line + b"3;3;3;OWNER\n")
    (tmp_path / "disp_3.asc").write_bytes(b"0;0;0;header\n4;4;4;OWNER\n")
    rows = read_fields(spark, str(tmp_path), "disp").collect()
    assert sorted(row.disp_id for row in rows) == ["1", "2", "3", "4"]
