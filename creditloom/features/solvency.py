"""Loan affordability ratios computed from monthly account activity before the loan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.features.history import (
    history_entries,
    monthly_history,
    aggregate_history_by_month,
)
from creditloom.functions.banking import inflow, is_overdrawn, outflow
from creditloom.functions.numbers import flag, ratio, rounded_ratio
from creditloom.operators.measures import (
    Measures,
    max_measure,
    finalize_mean,
    mean_measures,
)

RATIOS = ("loanpmtcovratio", "solvencyratio", "dpwdratio")


def monthly_solvency_ratios(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Compute three ratios per loan, weighting each month of pre-loan history equally.

    ``loanpmtcovratio`` is mean balance / instalment, ``solvencyratio`` is mean balance /
    (instalment + mean withdrawal), and ``dpwdratio`` is mean deposit / mean withdrawal.
    """
    transactions = history_entries(trans, loan, "type", "amount", "balance")
    return _compute_ratios(monthly_history(transactions, loan, _monthly_measures()))


def solvency_ratios_from_history(history: DataFrame) -> DataFrame:
    """Compute :func:`monthly_solvency_ratios` from persisted ``transactions_before_loan`` rows."""
    return _compute_ratios(aggregate_history_by_month(history, _monthly_measures()))


def fill_null_ratios(ratios: DataFrame) -> DataFrame:
    """Impute each null ratio with its mean over all loans, and count the imputed values per loan.

    The input is scanned twice, so pass a materialized table.
    """
    means = [
        rounded_ratio(F.sum(name) * 100, F.count(name) * 100, 24, 2).alias(name)
        for name in RATIOS
    ]
    with_means = ratios.withColumn("means", ratios.select(F.struct(*means)).scalar())
    filled_columns = {name: F.coalesce(name, f"means.{name}") for name in RATIOS}
    filled_count = sum(
        flag(F.isnull(name) & F.isnotnull(f"means.{name}")) for name in RATIOS
    )
    return with_means.withColumns(
        {**filled_columns, "filled_count": filled_count}
    ).drop("means")


def _monthly_measures() -> Measures:
    return {
        "overdrawn": max_measure(flag(is_overdrawn())),
        **mean_measures("balance", F.col("balance")),
        **mean_measures("deposit", inflow()),
        **mean_measures("withdrawal", outflow()),
    }


def _compute_ratios(monthly_totals: DataFrame) -> DataFrame:
    balance = finalize_mean("balance")
    deposit = finalize_mean("deposit")
    withdrawal = finalize_mean("withdrawal")
    instalment = F.col("payments").cast("double")
    return monthly_totals.groupBy("loan_id").agg(
        F.max("duration").alias("dur"),
        F.max("status").alias("status"),
        _round_ratio(F.avg(ratio(balance, instalment))).alias("loanpmtcovratio"),
        _round_ratio(F.avg(ratio(balance, withdrawal + instalment))).alias(
            "solvencyratio"
        ),
        _round_ratio(ratio(F.avg(deposit), F.avg(withdrawal))).alias("dpwdratio"),
        F.max("overdrawn").alias("negbalflag"),
    )


def _round_ratio(value: Column) -> Column:
    # Round to 10 decimal places first, so floating-point error cannot make a tie round down.
    return value.try_cast("decimal(38,10)").try_cast("decimal(24,2)")
