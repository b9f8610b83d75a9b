"""Queries for manually spot-checking the cleaned tables after a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.tables import clean_district
from creditloom.features.districts import district_demographics
from creditloom.features.history import transactions_before_loan
from creditloom.functions.dates import (
    compact_date,
    date_from_birth_number,
    gender_from_birth_number,
)
from creditloom.functions.numbers import flag, zero_if_null
from creditloom.operators.skew import salted_join

_MAX_PURPOSE_LENGTH = len("household")


def filter_orders_by_purpose(order: DataFrame, pattern: str) -> DataFrame:
    """Return standing orders whose entire purpose matches a case-insensitive ``LIKE`` pattern."""
    return order.filter(F.col("k_symbol").ilike(pattern))


def order_symbol_inspection(order: DataFrame) -> DataFrame:
    """Return each order's purpose, its byte length and any suffix past the maximum known length."""
    return order.select(
        "order_id",
        "k_symbol",
        F.substr("k_symbol", F.lit(_MAX_PURPOSE_LENGTH + 1)).alias("symbol_tail"),
        F.octet_length("k_symbol").alias("symbol_bytes"),
    )


def operations_before_loan(
    trans: DataFrame, loan: DataFrame, pattern: str
) -> DataFrame:
    """Return the transactions before each loan whose operation matches a ``LIKE`` pattern."""
    return transactions_before_loan(
        trans.filter(F.col("operation").ilike(pattern)), loan
    )


def distinct_payment_symbols(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Return the distinct purposes in the ledger (``trans``) and pre-loan history (``trxb4loan``).

    A transaction is in the pre-loan history if it precedes its account's latest loan, so a single
    scan covers both tables.
    """
    latest_loan_dates = loan.groupBy("account_id").agg(F.max("date").alias("last_loan"))
    transactions = trans.select("account_id", "date", "k_symbol")
    symbols = (
        salted_join(transactions, latest_loan_dates, "account_id", "left")
        .groupBy("k_symbol")
        .agg(F.max(F.col("date") < F.col("last_loan")).alias("in_history"))
    )
    tables = F.when(F.col("in_history"), F.lit(["trans", "trxb4loan"])).otherwise(
        F.lit(["trans"])
    )
    return symbols.select(F.explode(tables).alias("table_name"), "k_symbol")


def birth_number_inspection(raw_client: DataFrame) -> DataFrame:
    """Compare each birth number parsed as a plain date with its decoded gender and birth date.

    Plain date parsing fails for all women and yields future dates for clients born before 1970.
    """
    birth_number = F.col("birth_date")
    return raw_client.select(
        "client_id",
        birth_number.alias("birth_number"),
        compact_date(birth_number).alias("as_plain_date"),
        gender_from_birth_number(birth_number).alias("gender"),
        date_from_birth_number(birth_number).alias("birth_date"),
    )


def district_unemployment(raw_district: DataFrame, client: DataFrame) -> DataFrame:
    """Return each district's 1995 and 1996 unemployment rates and client count (``residents``).

    ``junk_rates`` counts the rates that were coerced to 0 because the raw value was not numeric.
    """
    rates = district_demographics(clean_district(raw_district))
    corrected = clean_district(raw_district, corrected=True)
    residents = client.groupBy("district_id").agg(
        F.count_distinct("client_id").alias("residents")
    )
    malformed_count = flag(F.isnotnull("un95") & F.isnull("a12")) + flag(
        F.isnotnull("un96") & F.isnull("a13")
    )
    districts = rates.join(corrected, "district_id").join(
        residents, "district_id", "left"
    )
    return districts.select(
        "district_id",
        "un95",
        "un96",
        malformed_count.alias("junk_rates"),
        zero_if_null("residents").alias("residents"),
    )
