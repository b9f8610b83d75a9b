"""Job entry points that read the ``source`` tables and write to the ``target`` warehouse."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.bank import Bank
from creditloom.cleaning.tables import clean_trans
from creditloom.features.feature_set import OUTPUT_TABLE_NAMES, FeatureSet
from creditloom.plans.build import build_features, build_training_set, load_bank
from creditloom.plans.ledger import StoredLedger, clean_stored_ledger
from creditloom.plans.refresh import StoredBehaviour
from creditloom.plans.summaries import column_summary, table_summary
from creditloom.plans.validation import outcome_totals, publish_valid_records
from creditloom.plans.versions import LedgerHistory
from creditloom.schemas import KINDS
from creditloom.sources.archive import restore_extracts
from creditloom.sources.tables import read_raw_tables, read_table
from creditloom.storage.warehouse import Warehouse


def load_bank_database(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load and clean the archived extract files, and return control totals for every column."""
    warehouse = Warehouse(spark, target)
    load_bank(restore_extracts(spark, source), warehouse)
    return column_summary(warehouse, KINDS)


def build_feature_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build and store the ten feature tables from the raw tables, and return the size of each."""
    warehouse = Warehouse(spark, target)
    build_features(Bank.from_raw(spark, source), warehouse)
    return table_summary(warehouse, OUTPUT_TABLE_NAMES.values())


def extracts_to_training_set(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build, store and return the training set from the archived extract files."""
    return build_training_set(restore_extracts(spark, source), Warehouse(spark, target))


def publish_validated_bank(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the valid records, quarantine all other rows, and return totals for each outcome."""
    warehouse = Warehouse(spark, target)
    publish_valid_records(read_raw_tables(spark, source), warehouse)
    return outcome_totals(warehouse)


def rewrite_stored_ledger(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the raw ledger as ``ledger_copy`` and clean it in place."""
    warehouse = Warehouse(spark, target)
    table_name = "ledger_copy"
    warehouse.replace(table_name, read_table(spark, source, "raw_trans"))
    return clean_stored_ledger(warehouse, table_name)


def merge_ledger_feed(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the ledger feed into the stored ledger, and return it with each entry's origin."""
    ledger = StoredLedger(Warehouse(spark, target))
    ledger.start_from(Bank.from_raw(spark, source).trans)
    ledger.merge(_read_feed(spark, source))
    return ledger.read().drop("delivered_at", "feed_id")


def refresh_loan_behaviour(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the ledger feed, refresh the stored behaviour features, and flag the changed rows."""
    bank = Bank.from_raw(spark, source)
    ledger = StoredLedger(Warehouse(spark, target))
    ledger.start_from(bank.trans)
    features = StoredBehaviour(ledger, bank.loan)
    features.start()
    return features.refresh(_read_feed(spark, source))


def ledger_version_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the ledger feed to the stored version history, and return all versions."""
    return _build_history(spark, source, target).read()


def training_set_as_of(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    timestamp: str = "2002-01-15",
) -> DataFrame:
    """Rebuild the training set from a snapshot of the stored ledger as of ``timestamp``.

    This reproduces the input of a model trained then, ignoring later corrections and deliveries.
    """
    bank = Bank.from_raw(spark, source)
    ledger = _build_history(spark, source, target).as_of(timestamp)
    snapshot = Bank(lambda kind: ledger if kind == "trans" else bank.table(kind))
    return FeatureSet(snapshot).training_dataset


def _build_history(
    spark: SparkSession, source: str, target: str | None
) -> LedgerHistory:
    history = LedgerHistory(Warehouse(spark, target))
    history.start_from(Bank.from_raw(spark, source).trans)
    history.add(_read_feed(spark, source))
    return history


def _read_feed(spark: SparkSession, source: str) -> DataFrame:
    return clean_trans(read_table(spark, source, "trans_feed"))
