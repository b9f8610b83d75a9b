"""Entry points for data quality checks on the tables in ``source``."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.bank import Bank
from creditloom.cleaning.tables import clean_trans
from creditloom.features.feature_set import FeatureSet
from creditloom.quality import keys, ledger, lines, loans, translations
from creditloom.sources.tables import read_raw_tables, read_table


def extract_load_warnings(spark: SparkSession, source: str) -> DataFrame:
    """Return extract lines with missing fields, extra fields or malformed numeric values."""
    return lines.extract_load_warnings(read_table(spark, source, "extract_lines"))


def code_translation_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw code's translation and flag codes that silently fall back to a default."""
    return translations.code_translation_audit(
        read_table(spark, source, "raw_account"), read_table(spark, source, "raw_trans")
    )


def entries_without_operation(spark: SparkSession, source: str) -> DataFrame:
    """Return transactions whose operation code is missing or unmapped."""
    return translations.entries_without_operation(
        read_table(spark, source, "raw_trans")
    )


def key_integrity_report(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned foreign keys in the raw tables."""
    return keys.key_integrity_report(read_raw_tables(spark, source))


def repeated_records(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate extract records, which cause fan-out when building features."""
    tables = read_raw_tables(spark, source)
    del tables["district"]
    return keys.repeated_records(tables)


def ledger_balance_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Return transactions whose balance does not reconcile with the previous transaction."""
    trans = clean_trans(read_table(spark, source, "raw_trans"), exact_money=True)
    return ledger.ledger_balance_breaks(trans)


def loan_record_violations(spark: SparkSession, source: str) -> DataFrame:
    """Return loans with an unknown account or status, or with invalid dates or terms."""
    bank = Bank.from_raw(spark, source)
    return loans.loan_record_violations(bank.loan, bank.account)


def training_set_attrition(spark: SparkSession, source: str) -> DataFrame:
    """Return each loan's training row count, or the first pipeline step that excludes it."""
    return loans.training_set_attrition(FeatureSet(Bank.from_raw(spark, source)))
