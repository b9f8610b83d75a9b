"""Entry points that replay a ``source`` table through a streaming job and return its output.

Rerunning a job with the same ``target`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.bank import Bank
from creditloom.storage.warehouse import Warehouse
from creditloom.streaming.inbox import replay
from creditloom.streaming.jobs import STREAMS, StreamingJob


def stream_ledger_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean and deduplicate entries in micro-batches, appending valid ones to a stored ledger."""
    return _backfill(spark, source, target, STREAMS["ingest"])


def stream_feed_upsert(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert feed micro-batches into the stored ledger, keeping each entry's latest version."""
    return _backfill(spark, source, target, STREAMS["upsert"])


def stream_feed_lateness(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count total, late and invalid feed records per delivery day."""
    return _backfill(spark, source, target, STREAMS["lateness"])


def stream_account_balances(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Track each account's current and minimum balance as entries arrive out of order."""
    return _backfill(spark, source, target, STREAMS["balances"])


def stream_overdraft_alerts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Raise one alert per loan and month in which its account was overdrawn during the term."""
    return _backfill(spark, source, target, STREAMS["alerts"])


def stream_loan_behaviour(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Update each loan's behaviour features as entries arrive."""
    return _backfill(spark, source, target, STREAMS["behaviour"])


def _backfill(
    spark: SparkSession, source: str, target: str | None, stream: StreamingJob
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    raw_stream = replay(source, stream.reads, warehouse)
    stream.start(
        raw_stream, Bank.from_raw(spark, source), warehouse, None
    ).awaitTermination()
    return stream.result(warehouse)
