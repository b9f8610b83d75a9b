"""Streaming jobs that update the stored ledger and monitor its source feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.cleaning.tables import clean_trans
from creditloom.functions.numbers import zero_if_null
from creditloom.operators.frames import with_date_barrier, union_by_name
from creditloom.operators.measures import (
    count_measure,
    count_where,
    max_measure,
    measure_aggregates,
    merge_aggregates,
    total,
)
from creditloom.plans.ledger import StoredLedger
from creditloom.storage.keyed import AppendOnlyTable
from creditloom.storage.warehouse import Warehouse
from creditloom.streaming.batches import with_batch_id, filter_by_batch_id, start

INGESTED_TABLE = "ingested_ledger"
REJECTS_TABLE = "ingest_rejects"
LATENESS_TABLE = "feed_lateness"
RECEIPTS_TABLE = "feed_receipts"

GRACE_DAYS = 3


def ingest_entries(
    raw_entries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate incoming entries, then append them to ``ingested_ledger``.

    Entries missing an id, account or date go to ``ingest_rejects``. Duplicates are detected by id
    lookup in the stored ledger, so they can arrive arbitrarily late without growing stream state.
    """
    ledger = AppendOnlyTable(warehouse, INGESTED_TABLE, "trans_id")
    ledger.prepare(clean_trans(raw_entries))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries = with_date_barrier(clean_trans(batch_df))
        warehouse.put_part(
            REJECTS_TABLE, batch_id, entries.filter(_is_missing_required_fields())
        )
        ledger.insert_new(entries.filter(~_is_missing_required_fields()))

    return start(raw_entries, process_batch, warehouse, INGESTED_TABLE, interval)


def apply_feed(
    raw_feed: DataFrame, ledger: StoredLedger, interval: str | None = None
) -> StreamingQuery:
    """Upsert each feed batch into an initialised ledger, never overwriting a newer version."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ledger.merge(batch_df)

    return start(
        clean_trans(raw_feed), process_batch, ledger.warehouse, "ledger", interval
    )


def monitor_feed(
    raw_feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``feed_lateness``: volume and counts of late and invalid records per delivery day.

    ``feed_receipts`` stores the batch in which each record first arrived, to avoid double counting.
    """
    delivery_day = F.to_date("delivered_at")
    records = clean_trans(raw_feed).select(
        "feed_id",
        "amount",
        delivery_day.alias("delivery_day"),
        F.datediff(delivery_day, "date").alias("lag"),
        _is_missing_required_fields().alias("unusable"),
    )
    measures = {
        "records": count_measure(),
        "unusable_records": count_where(F.col("unusable")),
        "late_records": count_where(F.col("lag") > GRACE_DAYS),
        "max_lag_days": max_measure("lag"),
        "amount": total(zero_if_null("amount")),
    }

    def aggregate_by_day(
        df: DataFrame, aggregates: list[Column], batch_id: int
    ) -> DataFrame:
        return with_batch_id(df.groupBy("delivery_day").agg(*aggregates), batch_id)

    receipts = AppendOnlyTable(warehouse, RECEIPTS_TABLE, "feed_id")
    receipts.prepare(with_batch_id(records, 0))
    warehouse.recover(LATENESS_TABLE)
    warehouse.create(
        LATENESS_TABLE,
        aggregate_by_day(records, measure_aggregates(measures), 0).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_stats = warehouse.read(LATENESS_TABLE)
        if filter_by_batch_id(daily_stats, batch_id).isEmpty():
            receipts.insert_new(with_batch_id(batch_df, batch_id))
            new_records = filter_by_batch_id(receipts.read(), batch_id)
            daily_stats = union_by_name(
                [
                    daily_stats,
                    aggregate_by_day(
                        new_records, measure_aggregates(measures), batch_id
                    ),
                ]
            )
            warehouse.rewrite(
                LATENESS_TABLE,
                aggregate_by_day(daily_stats, merge_aggregates(measures), batch_id),
            )

    return start(records, process_batch, warehouse, LATENESS_TABLE, interval)


def _is_missing_required_fields() -> Column:
    return F.isnull("trans_id") | F.isnull("account_id") | F.isnull("date")
