"""Incremental updates to a stored ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.dates import compact_date
from creditloom.functions.text import strip_quotes
from creditloom.operators.copies import deduplicate
from creditloom.operators.frames import filter_not_null, move_column, update_where
from creditloom.storage.keyed import AppendOnlyTable, MergeOnReadTable
from creditloom.storage.scratch import materialize, scratch_scope
from creditloom.storage.warehouse import Warehouse


class StoredLedger:
    """The ``ledger`` table, which holds the latest record for each ``trans_id``.

    A feed contains cleaned ledger records, versioned by ``delivered_at`` and then ``feed_id``.
    A newer record replaces the entire row. Records without a ``trans_id`` go to the
    ``feed_rejects`` table. Applying a feed is idempotent, so an interrupted job can safely be
    rerun.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._entries = MergeOnReadTable(warehouse, "ledger", "trans_id")

    def start_from(self, trans: DataFrame) -> None:
        """Prepare for feeds, initializing the ledger from the cleaned extract if it is missing."""
        origin = F.lit("extract")
        self._entries.start_from(
            lambda: baseline_records(trans).withColumn("origin", origin)
        )

    def read(self) -> DataFrame:
        """Return the current entries with their ``delivered_at`` and ``feed_id``.

        An entry's ``origin`` is ``extract``, ``updated`` or ``inserted``.
        """
        return self._entries.read()

    @scratch_scope()
    def merge(self, feed: DataFrame) -> None:
        """Upsert a feed, writing only the entries that it changes."""
        incoming = materialize(_latest_records(reject_null_ids(feed, self.warehouse)))
        existing = self._entries.matching(incoming, exactly=False).select(
            "trans_id", _version_key().alias("applied"), "origin"
        )
        is_newer = F.isnull("applied") | (_version_key() > F.col("applied"))
        changes = incoming.join(existing, "trans_id", "left").filter(is_newer)
        origin = F.when(F.col("origin") != "inserted", "updated").otherwise("inserted")
        self._entries.upsert(changes.withColumn("origin", origin))


def as_baseline_feed(trans: DataFrame) -> DataFrame:
    """Add null feed metadata to extract entries, so they sort before any delivered record."""
    return trans.withColumns(
        {
            "delivered_at": F.lit(None).cast("timestamp_ntz"),
            "feed_id": F.lit(None).cast("bigint"),
        }
    )


def baseline_records(trans: DataFrame) -> DataFrame:
    """Deduplicate the cleaned extract and apply :func:`as_baseline_feed`."""
    return as_baseline_feed(deduplicate(trans, "trans_id"))


def reject_null_ids(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return records with a ``trans_id``, and add the rest to ``feed_rejects`` without duplicates."""
    rejects = AppendOnlyTable(warehouse, "feed_rejects", "feed_id")
    rejects.prepare(feed)
    rejects.insert_new(feed.filter(F.isnull("trans_id")))
    return filter_not_null(feed, "trans_id")


def clean_stored_ledger(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Clean a stored copy of the raw ledger in place and return the rewritten table.

    Strips quotes from ``bank`` and ``k_symbol``, converts their empty strings to null, and replaces
    the string ``trans_date`` with a parsed ``date``. The operation is idempotent.
    """
    warehouse.recover(table_name)
    ledger = warehouse.read(table_name)
    for column in ("bank", "k_symbol"):
        ledger = ledger.withColumn(column, strip_quotes(column))
        ledger = update_where(ledger, column, None, F.col(column) == "")
    if "trans_date" in ledger.columns:
        ledger = ledger.withColumn("trans_date", compact_date(F.col("trans_date")))
        ledger = move_column(
            ledger.withColumnRenamed("trans_date", "date"), "date", "account_id"
        )
    warehouse.rewrite(table_name, ledger)
    return warehouse.read(table_name)


def _version_key() -> Column:
    return F.struct("delivered_at", "feed_id")


def _latest_records(records: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*records.columns), _version_key())
    return records.groupBy("trans_id").agg(latest.alias("record")).select("record.*")
