"""Repayment risk: an early warning training set and loan loss provisions based on roll rates.

An account defaults when it first falls three instalments behind. Both jobs take the output of
:func:`creditloom.reports.arrears.loan_arrears_by_month`.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import month_number
from creditloom.functions.numbers import flag, zero_if_null
from creditloom.reports.arrears import (
    WORST_STAGE,
    arrears_roll_rates,
    repayable_loans,
    with_arrears_stage,
)
from creditloom.reports.cashflow import monthly_account_cashflow

WARNING_MONTHS = 6
LOOKBACK_MONTHS = 3
PROVISION_MONTHS = 12


def early_warning_dataset(arrears: DataFrame, trans: DataFrame) -> DataFrame:
    """Build one row per account and month before any default, with trailing three-month cash flow.

    ``label`` flags a default within six months, and is null if the transaction history ends sooner.
    """
    month_offset = F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_MONTHS - 1)))
    trailing_cashflow = (
        monthly_account_cashflow(trans)
        .withColumn("months_on", month_offset)
        .groupBy(
            "account_id", F.add_months("month_start", "months_on").alias("month_start")
        )
        .agg(
            F.sum("inflow").alias("inflow"),
            F.sum("outflow").alias("outflow"),
            F.count_if(F.col("lowest_balance") < 0)
            .cast("int")
            .alias("overdrawn_months"),
            F.min("lowest_balance").alias("lowest_balance"),
        )
    )
    month = F.col("month_start")
    default_month = F.col("defaulted")
    first_default = F.min(F.when(F.col("stage") == WORST_STAGE, month))
    horizon = F.add_months(month, WARNING_MONTHS)
    is_observed = horizon <= trans.select(F.max("date")).scalar()
    return (
        with_arrears_stage(arrears)
        .withColumn("defaulted", first_default.over(Window.partitionBy("account_id")))
        .filter(F.isnull(default_month) | (month < default_month))
        .join(trailing_cashflow, ["account_id", "month_start"], "left")
        .select(
            *("account_id", "month_start", "due", "arrears", "stage"),
            *(
                zero_if_null(name).alias(name)
                for name in ("inflow", "outflow", "overdrawn_months")
            ),
            "lowest_balance",
            F.when(is_observed, flag(default_month <= horizon)).alias("label"),
        )
    )


def loan_loss_provisions(
    arrears: DataFrame, loan: DataFrame, reporting_date: date
) -> DataFrame:
    """Compute each borrower's month-end exposure and loan loss provision.

    The 12-month ``probability`` of default comes from a Markov chain over the roll rates up to the
    reporting month. ``arrears`` is scanned twice, so pass a materialized DataFrame.
    """
    reporting_month = month_number(F.lit(reporting_date))
    history = arrears.filter(month_number("month_start") <= reporting_month)
    latest_arrears = (
        with_arrears_stage(history)
        .groupBy("account_id")
        .agg(
            *(
                F.max_by(name, "month_start").alias(name)
                for name in ("stage", "arrears")
            )
        )
    )
    remaining_months = F.greatest(
        month_number("date") + F.col("duration") - reporting_month, F.lit(0)
    )
    outstanding = (
        repayable_loans(loan)
        .filter(month_number("date") <= reporting_month)
        .groupBy("account_id")
        .agg(
            F.sum(F.col("payments") * remaining_months.cast("int")).alias("not_yet_due")
        )
    )
    exposure = (F.greatest("arrears", F.lit(0)) + F.col("not_yet_due")).cast(
        "decimal(26,2)"
    )
    probability = F.get(F.lit(_default_probabilities(history)), zero_if_null("stage"))
    return (
        outstanding.join(latest_arrears, "account_id", "left")
        .filter(exposure > 0)
        .select(
            "account_id",
            *(zero_if_null(name).alias(name) for name in ("stage", "arrears")),
            exposure.alias("exposure"),
            probability.alias("probability"),
            (exposure * probability).alias("provision"),
        )
    )


def _default_probabilities(history: DataFrame) -> list[float]:
    """Return each stage's probability of reaching ``WORST_STAGE`` within ``PROVISION_MONTHS``."""
    transition_matrix = np.zeros((WORST_STAGE + 1, WORST_STAGE + 1))
    for row in (
        arrears_roll_rates(history).filter(F.col("from_stage") < WORST_STAGE).collect()
    ):
        transition_matrix[row.from_stage, row.to_stage] = row.share
    transition_matrix += np.diag(~transition_matrix.any(axis=1))
    return np.linalg.matrix_power(transition_matrix, PROVISION_MONTHS)[
        :, WORST_STAGE
    ].tolist()
