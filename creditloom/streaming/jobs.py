"""Registry of streaming jobs by name, each with its source table and result reader."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creditloom.cleaning.bank import Bank
from creditloom.plans.ledger import StoredLedger
from creditloom.storage.warehouse import Warehouse
from creditloom.streaming import accounts, ledger
from creditloom.streaming.batches import BATCH_ID_COLUMN


class StreamingJob(NamedTuple):
    """A streaming job. ``start`` takes the raw stream, bank, warehouse and trigger interval."""

    reads: str
    start: Callable[[DataFrame, Bank, Warehouse, str | None], StreamingQuery]
    result: Callable[[Warehouse], DataFrame]


def _apply_feed(
    raw_feed: DataFrame, bank: Bank, warehouse: Warehouse, interval: str | None
) -> StreamingQuery:
    stored_ledger = StoredLedger(warehouse)
    stored_ledger.start_from(bank.trans)
    return ledger.apply_feed(raw_feed, stored_ledger, interval)


def _stored(table: str) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: warehouse.read(table).drop(
        BATCH_ID_COLUMN, accounts.TOTALS_COLUMN
    )


STREAMS = {
    "ingest": StreamingJob(
        reads="raw_trans",
        start=lambda raw, _bank, *args: ledger.ingest_entries(raw, *args),
        result=_stored(ledger.INGESTED_TABLE),
    ),
    "upsert": StreamingJob(
        reads="trans_feed",
        start=_apply_feed,
        result=lambda warehouse: StoredLedger(warehouse)
        .read()
        .drop("delivered_at", "origin"),
    ),
    "lateness": StreamingJob(
        reads="trans_feed",
        start=lambda raw, _bank, *args: ledger.monitor_feed(raw, *args),
        result=_stored(ledger.LATENESS_TABLE),
    ),
    "balances": StreamingJob(
        reads="raw_trans",
        start=lambda raw, _bank, *args: accounts.track_balances(raw, *args),
        result=_stored(accounts.BALANCES_TABLE),
    ),
    "alerts": StreamingJob(
        reads="raw_trans",
        start=lambda raw, bank, *args: accounts.raise_overdraft_alerts(
            raw, bank.loan, *args
        ),
        result=_stored(accounts.ALERTS_TABLE),
    ),
    "behaviour": StreamingJob(
        reads="raw_trans",
        start=lambda raw, bank, *args: accounts.track_loan_behaviour(
            raw, bank.loan, *args
        ),
        result=_stored(accounts.BEHAVIOUR_TABLE),
    ),
}
