"""Streaming sources: a landing directory of Parquet files, or a replayed source table."""

import math

from pyspark.sql import DataFrame, SparkSession

from creditloom.schemas import source_schema
from creditloom.sources.tables import read_table, table_path
from creditloom.storage import files
from creditloom.storage.warehouse import Warehouse

_MIN_BATCHES = 3
_MIN_CHUNKS = 12
_MAX_ROWS_PER_CHUNK = 4_000_000
_MAX_FILES_PER_BATCH = 10_000


def read_inbox(
    spark: SparkSession, path: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using a source table's schema."""
    reader = spark.readStream.schema(source_schema(table))
    # By default Spark ignores a new file whose timestamp is a week older than the latest file's.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def replay(source: str, table: str, warehouse: Warehouse) -> DataFrame:
    """Replay a source table as a stream of several micro-batches, regardless of its file count.

    Each unprocessed source file is split into chunks in the warehouse inbox, exactly once. If the
    files are already small enough, prefer reading them in place with :func:`read_inbox`.
    """
    spark = warehouse.spark
    inbox_path = warehouse.path(f"_inbox/{table}")
    row_count = read_table(spark, source, table).count()
    # Use a glob pattern so that the path can be either a single file or a directory.
    parent_dir, _, basename = table_path(source, table).rpartition("/")
    (
        read_inbox(spark, f"{parent_dir}/{{{basename}}}", table, _MAX_FILES_PER_BATCH)
        .writeStream.trigger(availableNow=True)
        .option(
            "maxRecordsPerFile", min(row_count // _MIN_CHUNKS + 1, _MAX_ROWS_PER_CHUNK)
        )
        .start(
            f"{inbox_path}/pieces",
            "parquet",
            checkpointLocation=f"{inbox_path}/progress",
        )
        .awaitTermination()
    )
    file_count = files.count_matching(spark, f"{inbox_path}/pieces/*.parquet")
    return read_inbox(
        spark, f"{inbox_path}/pieces", table, _files_per_batch(file_count)
    )


def _files_per_batch(file_count: int) -> int:
    """Size batches evenly, with enough to checkpoint progress and none too large to retry."""
    limit_for_min_batches = (file_count - 1) // (_MIN_BATCHES - 1)
    even_batch_size = math.ceil(file_count / _MIN_BATCHES)
    return max(min(even_batch_size, limit_for_min_batches, _MAX_FILES_PER_BATCH), 1)
