"""Entry points that clean a raw table from ``source`` and write it to the ``target`` warehouse.

Each overwrites the existing table, then reads it back and returns it.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.bank import Bank
from creditloom.storage.warehouse import Warehouse


def clean_account(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``account`` with parsed opening dates and translated statement frequencies."""
    return _clean_and_store(spark, source, target, "account")


def clean_client(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``client`` with gender and birth date derived from the birth number."""
    return _clean_and_store(spark, source, target, "client")


def clean_disp(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``disp`` (client roles on accounts) with unquoted role names."""
    return _clean_and_store(spark, source, target, "disp")


def clean_card(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``card`` with parsed issue dates."""
    return _clean_and_store(spark, source, target, "card")


def clean_order(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``order`` (standing orders) with translated purposes and normalised payee accounts."""
    return _clean_and_store(spark, source, target, "order")


def clean_loan(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``loan`` with parsed origination dates and unquoted status codes."""
    return _clean_and_store(spark, source, target, "loan")


def clean_trans(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``trans`` with parsed dates, translated codes and amounts rounded to whole units."""
    return _clean_and_store(spark, source, target, "trans")


def clean_district(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``district`` with unquoted names and statistics cast to numeric types."""
    return _clean_and_store(spark, source, target, "district")


def _clean_and_store(
    spark: SparkSession, source: str, target: str | None, name: str
) -> DataFrame:
    return Warehouse(spark, target).replace(
        name, Bank.from_raw(spark, source).table(name)
    )
