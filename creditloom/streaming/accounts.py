"""Streaming jobs that track balances, overdrafts and loan behaviour as ledger entries arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.cleaning.tables import clean_trans
from creditloom.features.behaviour import (
    BEHAVIOUR_KEY,
    ENTRY_COLUMNS,
    merge_behaviour_totals,
    behaviour_columns,
    behaviour_totals,
)
from creditloom.functions.banking import is_overdrawn
from creditloom.functions.dates import month_number
from creditloom.operators.frames import filter_dated, empty_like, union_by_name
from creditloom.operators.skew import adaptive_skew_join
from creditloom.storage.keyed import AppendOnlyTable, MergeOnReadTable
from creditloom.storage.scratch import materialize
from creditloom.storage.warehouse import Warehouse
from creditloom.streaming.batches import with_batch_id, filter_by_batch_id, start

BALANCES_TABLE = "account_balances"
ALERTS_TABLE = "overdraft_alerts"
BEHAVIOUR_TABLE = "current_loan_behaviour"

TOTALS_COLUMN = "totals"


def track_balances(
    raw_entries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each account's latest and lowest balance in ``account_balances``.

    The latest entry is determined by booking order, not arrival order. The state holds one row per
    account and is unaffected by duplicate entries.
    """
    latest_entry = F.max(F.struct("date", "trans_id", "balance"))
    balances = (
        filter_dated(clean_trans(raw_entries), "account_id", "balance")
        .groupBy("account_id")
        .agg(
            latest_entry["trans_id"].alias("last_trans_id"),
            latest_entry["date"].alias("last_date"),
            latest_entry["balance"].alias("balance"),
            F.min("balance").alias("lowest_balance"),
            F.max(F.when(is_overdrawn(), F.col("date"))).alias("last_negative_date"),
        )
    )
    table = MergeOnReadTable(warehouse, BALANCES_TABLE, "account_id")
    table.start_from(lambda: empty_like(balances))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)

    return start(balances, process_batch, warehouse, BALANCES_TABLE, interval)


def raise_overdraft_alerts(
    raw_entries: DataFrame,
    loan: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row to ``overdraft_alerts`` per loan and month of its term with an overdraft."""
    overdrafts = (
        clean_trans(raw_entries).filter(is_overdrawn()).select("account_id", "date")
    )
    loans = loan.drop("amount", "status").distinct()
    table = AppendOnlyTable(warehouse, ALERTS_TABLE, "loan_id", "month_start")
    table.prepare(_build_alerts(empty_like(overdrafts), empty_like(loans)))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.insert_new(_build_alerts(batch_df, loans))

    return start(overdrafts, process_batch, warehouse, ALERTS_TABLE, interval)


def track_loan_behaviour(
    raw_entries: DataFrame,
    loan: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain behaviour features over all entries received so far in ``current_loan_behaviour``.

    Each row also stores the running ``totals`` behind its features, so a batch can update them
    without rereading earlier entries. Its ``batch_id`` prevents double counting a replayed batch.
    """
    entries = clean_trans(raw_entries).select("account_id", "date", *ENTRY_COLUMNS)
    table = MergeOnReadTable(warehouse, BEHAVIOUR_TABLE, *BEHAVIOUR_KEY)
    template_df = _build_behaviour_rows(
        behaviour_totals(empty_like(entries), empty_like(loan)), 0
    )
    table.start_from(lambda: empty_like(template_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = materialize(behaviour_totals(batch_df, loan))
        stored_df = materialize(table.matching(batch_totals))
        totals = union_by_name([stored_df.select(f"{TOTALS_COLUMN}.*"), batch_totals])
        pending_totals = totals.join(
            filter_by_batch_id(stored_df, batch_id), list(BEHAVIOUR_KEY), "left_anti"
        )
        table.upsert(_build_behaviour_rows(pending_totals, batch_id))

    return start(entries, process_batch, warehouse, BEHAVIOUR_TABLE, interval)


def _build_alerts(overdrafts: DataFrame, loans: DataFrame) -> DataFrame:
    # One row per account and month is enough: if any overdraft in a month falls on or after the
    # loan's start date, so does the last one.
    monthly_overdrafts = overdrafts.groupBy(
        "account_id", F.trunc("date", "month").alias("month_start")
    ).agg(F.max("date").alias("last_overdraft"))
    in_term = (F.col("last_overdraft") >= F.col("date")) & (
        month_number("month_start") <= month_number("date") + F.col("duration")
    )
    alerts = adaptive_skew_join(loans, monthly_overdrafts, "account_id").filter(in_term)
    return alerts.select("loan_id", "month_start", "account_id", "payments")


def _build_behaviour_rows(totals: DataFrame, batch_id: int) -> DataFrame:
    merged = merge_behaviour_totals(totals)
    features = merged.select(
        *behaviour_columns(), F.struct(*merged.columns).alias(TOTALS_COLUMN)
    )
    return with_batch_id(features, batch_id)
