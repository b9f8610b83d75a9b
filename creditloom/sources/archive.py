"""Restore extract files that were archived as a table with one row per line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.schemas import KINDS
from creditloom.sources.extracts import NOT_BLANK
from creditloom.sources.tables import read_table
from creditloom.storage.scratch import scratch_folder
from creditloom.storage.sizes import estimate_input_bytes, shuffle_partitions

_MIN_LINES_PER_CHUNK = 20_000
_MAX_LINES_PER_CHUNK = 2_000_000
_STORED_BYTES_PER_LINE = 16


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the archived lines that load as rows, excluding headers and blank lines."""
    return lines.filter((F.col("line_no") > 1) & F.col("line_text").rlike(NOT_BLANK))


def write_extract_files(lines: DataFrame, folder: str, lines_per_piece: int) -> None:
    """Write archived lines to a new extract folder, preserving their order and line endings.

    Large files are split into chunks so that no task has to hold a whole file. Each chunk starts
    with the file's header, or with a blank line if the header is missing.
    """
    chunk_cols = ["kind", "file", "piece"]
    # Hash file names because they may not be valid on the target file system.
    lines = lines.withColumn("file", F.xxhash64("file_name"))
    body = lines.filter(F.col("line_no") > 1).withColumn(
        "piece", F.floor((F.col("line_no") - 2) / lines_per_piece)
    )
    file_headers = lines.filter(F.col("line_no") == 1)
    headers = (
        body.select(chunk_cols)
        .distinct()
        .join(file_headers, ["kind", "file"], "left")
        .fillna({"line_no": 1, "line_text": ""})
    )
    sorted_df = (
        headers.unionByName(body)
        .repartition(*chunk_cols)
        .sortWithinPartitions(*chunk_cols, "line_no")
    )
    sorted_df.select(*chunk_cols, "line_text").write.partitionBy(chunk_cols).text(
        folder
    )


def restore_extracts(
    spark: SparkSession, source: str, kinds: Sequence[str] = KINDS
) -> str:
    """Restore the files in a source's ``extract_lines`` to scratch space and return the folder."""
    folder = f"{scratch_folder(spark)}/extracts"
    lines = read_table(spark, source, "extract_lines")
    lines_per_task = (
        estimate_input_bytes(lines)
        // _STORED_BYTES_PER_LINE
        // shuffle_partitions(spark)
    )
    lines_per_chunk = min(
        max(lines_per_task, _MIN_LINES_PER_CHUNK), _MAX_LINES_PER_CHUNK
    )
    write_extract_files(
        lines.filter(F.col("kind").isin(*kinds)), folder, lines_per_chunk
    )
    return folder
