"""Helpers for running ``foreachBatch`` queries and detecting replayed micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.storage.scratch import scratch_scope
from creditloom.storage.warehouse import Warehouse

BATCH_ID_COLUMN = "batch_id"


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    job_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a checkpointed query that passes each batch's new or updated rows to ``process_batch``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes all available data and then terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"_progress/{job_name}"))
        .trigger(**trigger)
        .foreachBatch(scratch_scope()(process_batch))
        .start()
    )


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the micro-batch that writes the rows."""
    return df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint"))


def filter_by_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Return the rows with the given batch ID."""
    return df.filter(F.col(BATCH_ID_COLUMN) == batch_id)
