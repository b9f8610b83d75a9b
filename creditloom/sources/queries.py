"""Entry points that read the extract files archived in a source's ``extract_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.archive import restore_extracts
from creditloom.sources.extracts import (
    QUOTED_KINDS,
    UNQUOTED_KINDS,
    read_by_position,
    read_extract,
)
from creditloom.storage.warehouse import Warehouse


def read_quoted_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Read the account, client and card files as string fields, stripping enclosing quotes."""
    return read_by_position(
        spark, restore_extracts(spark, source, QUOTED_KINDS), QUOTED_KINDS
    )


def read_unquoted_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Read the five unquoted extract kinds as string fields, preserving any quote characters."""
    return read_by_position(
        spark, restore_extracts(spark, source, UNQUOTED_KINDS), UNQUOTED_KINDS
    )


def load_ledger_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite ``staged_trans`` with typed but uncleaned entries from the ledger files."""
    entries = read_extract(spark, restore_extracts(spark, source, ["trans"]), "trans")
    return Warehouse(spark, target).replace("staged_trans", entries)
