"""Entry points for borrower graph queries over the raw data at ``source``."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.bank import Bank
from creditloom.network import borrowers


def connected_borrower_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return groups of accounts connected by shared holders, with their credit exposure."""
    return borrowers.connected_borrower_groups(Bank.from_raw(spark, source))


def distance_to_default(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of shared-holder hops from each account to the nearest bad loan."""
    return borrowers.distance_to_default(Bank.from_raw(spark, source))
