"""Read the bank's semicolon-delimited extract files.

An extract folder contains files or subfolders named after each kind: ``trans.asc``,
``trans_00001.asc``, ``trans/`` or ``kind=trans/``. Line 1 of every file is its header, even if
blank. Fields map to the schema's columns by position. Large files are read in parallel splits.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.numbers import parse_number
from creditloom.functions.text import null_if_length
from creditloom.operators.frames import (
    literal_frame,
    with_optimizer_barrier,
    union_by_name,
)
from creditloom.schemas import FILE_COLUMNS, KINDS
from creditloom.storage import files

# These kinds may enclose fields in double quotes. The others treat quotes as literal characters.
QUOTED_KINDS = ("account", "client", "card")
UNQUOTED_KINDS = tuple(kind for kind in KINDS if kind not in QUOTED_KINDS)

NOT_BLANK = r"[^\x00-\x20]"

_FIELD_AND_SEPARATOR = r'("[^"]*+(?:""[^"]*+)*+"|[^;]*+);'


def split_line(line: Column, quoted: bool) -> Column:
    """Split a line into an array of raw fields, dropping a trailing carriage return."""
    text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    if quoted:
        return F.regexp_extract_all(
            F.concat(text, F.lit(";")), F.lit(_FIELD_AND_SEPARATOR)
        )
    return F.split(text, ";")


def field_at(fields: Column | str, position: Column | int, quoted: bool) -> Column:
    """Return the :func:`split_line` field at a zero-based position, or null if empty or missing.

    If ``quoted`` is true, strip the enclosing quotes and unescape the quotes inside them.
    """
    field = F.get(fields, position)
    if quoted:
        unquoted = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
        field = F.when(field.like('"%"'), unescaped).otherwise(field)
    return null_if_length(field, 0)


def read_fields(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read one extract kind as strings, with the schema's column names and one row per data line.

    Empty and missing fields are null, and extra fields are ignored.
    """
    quoted = kind in QUOTED_KINDS
    fields = split_line(F.col("line"), quoted).alias("fields")
    columns = [
        field_at("fields", position, quoted).alias(name)
        for position, name in enumerate(FILE_COLUMNS[kind])
    ]
    return _read_lines(spark, folder, kind).select(fields).select(columns)


def read_extract(
    spark: SparkSession, folder: str, kind: str, junk: int | None = 0
) -> DataFrame:
    """Read one extract kind, coercing each field to its declared type. No line is rejected.

    Numeric fields that cannot be parsed fall back to ``junk``.
    """
    numeric_types = {
        name: dtype for name, dtype in FILE_COLUMNS[kind].items() if dtype != "string"
    }
    return with_optimizer_barrier(
        read_fields(spark, folder, kind)
        .withColumns({name: F.trim(name) for name in numeric_types})
        .withColumns(
            {
                name: parse_number(F.col(name), numeric_types[name], junk)
                for name in numeric_types
            }
        )
    )


def read_by_position(
    spark: SparkSession, folder: str, kinds: Iterable[str]
) -> DataFrame:
    """Read and union several extract kinds as columns ``kind``, ``field_1``, ``field_2``, ..."""

    def read_kind(kind: str) -> DataFrame:
        fields_df = read_fields(spark, folder, kind)
        names = [f"field_{position + 1}" for position in range(len(fields_df.columns))]
        return fields_df.toDF(*names).select(F.lit(kind).alias("kind"), "*")

    return union_by_name(map(read_kind, kinds))


def _read_lines(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no extract folder {folder}.")
    pattern = f"{folder}/{{{kind},{kind}[._]*,kind={kind}}}"
    if not files.count_matching(spark, pattern):
        return literal_frame(spark, [], "line string")
    # The CSV reader skips blank lines and each file's first non-blank line. Its field splitting
    # mishandles stray carriage returns, so disable it by using newline as the separator and quote.
    lines = spark.read.csv(
        pattern,
        schema="line string",
        header=True,
        sep="\n",
        lineSep="\n",
        quote="\n",
        recursiveFileLookup=True,
    )
    return union_by_name([lines, *_recover_lines_skipped_as_headers(spark, pattern)])


def _recover_lines_skipped_as_headers(
    spark: SparkSession, pattern: str
) -> list[DataFrame]:
    """Return the first data line of each file with a blank header, or an empty list if none."""
    text_df = spark.read.text(pattern, lineSep="\n", recursiveFileLookup=True)
    file_path = F.col("_metadata.file_path")

    def group_by_file(condition: Column) -> GroupedData:
        first_splits = text_df.filter(
            (F.col("_metadata.file_block_start") == 0) & condition
        )
        line_id = F.monotonically_increasing_id().alias("place")
        return first_splits.select(file_path.alias("file"), line_id, "value").groupBy(
            "file"
        )

    non_blank_id = F.when(F.col("value").rlike(NOT_BLANK), F.col("place"))
    header_flags = group_by_file(F.lit(True)).agg(
        (F.min("place") < F.min(non_blank_id)).alias("blank")
    )
    headerless_files = [row.file for row in header_flags.filter("blank").collect()]
    first_data_line = F.min_by("value", non_blank_id).alias("line")
    return (
        [
            group_by_file(file_path.isin(headerless_files))
            .agg(first_data_line)
            .drop("file")
        ]
        if headerless_files
        else []
    )
