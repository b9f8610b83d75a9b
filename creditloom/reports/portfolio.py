"""Loan portfolio volume and default rates by region and segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.bank import Bank
from creditloom.features.districts import account_districts
from creditloom.features.training import LABEL
from creditloom.functions.banking import BAD_STATUSES, has_status
from creditloom.functions.numbers import zero_if_null
from creditloom.operators.skew import adaptive_skew_join

SEGMENT_COLUMNS = ("gender", "agebracket", "ccflag", "negbalcount")


def regional_loan_book(bank: Bank) -> DataFrame:
    """Roll up loans and defaults by region, district and origination year, with subtotals.

    ``depth`` is the number of those three columns that a row is grouped by.
    """
    loans = bank.loan.select(
        "loan_id",
        "account_id",
        "amount",
        F.year("date").alias("loan_year"),
        has_status(BAD_STATUSES).alias("bad"),
    )
    regions = bank.district.select("district_id", F.col("a3").alias("region"))
    loans_with_district = adaptive_skew_join(
        loans.distinct(), account_districts(bank.account), "account_id", "left"
    )
    rollup_cols = ["region", "district_id", "loan_year"]
    loan_count, bad_count, default_rate = default_counts(F.col("bad"))
    rollup = (
        adaptive_skew_join(loans_with_district, regions, "district_id", "left")
        .rollup(rollup_cols)
        .agg(
            loan_count,
            bad_count,
            zero_if_null(F.sum("amount")).alias("amount"),
            zero_if_null(F.sum(F.when(F.col("bad"), F.col("amount")))).alias(
                "bad_amount"
            ),
            default_rate,
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
        )
    )
    return rollup.select("depth", *rollup.columns[:-1])


def default_rate_by_segment(
    training: DataFrame, columns: Sequence[str] = SEGMENT_COLUMNS
) -> DataFrame:
    """Compute default rates for every grouping set in the cube of ``columns``.

    ``left_out`` is a bitmask of the columns excluded from the grouping set, with the first column
    as the most significant bit.
    """
    cube = training.cube(*columns).agg(
        *default_counts(F.col(LABEL) == 1),
        F.grouping_id().cast("int").alias("left_out")
    )
    return cube.select("left_out", *cube.columns[:-1])


def default_counts(is_bad: Column) -> list[Column]:
    """Return aggregate expressions for the loan count, bad loan count and default rate."""
    loan_count = F.count("*")
    bad_count = F.count_if(is_bad)
    return [
        loan_count.alias("loans"),
        bad_count.alias("bad_loans"),
        (bad_count / loan_count).alias("default_rate"),
    ]
