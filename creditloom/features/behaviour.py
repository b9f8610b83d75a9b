"""Account behaviour features computed from transactions before loan origination.

Features are computed in two steps: partial aggregates that can be merged across batches, then
the final means and ratios. Streaming jobs store the partial aggregates and derive the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.features.history import (
    distinct_history_entries,
    history_entries,
    with_duration,
)
from creditloom.functions.banking import default_label, is_penalty
from creditloom.functions.caching import built_once
from creditloom.functions.numbers import flag, rounded_ratio
from creditloom.operators.measures import (
    Measures,
    count_measure,
    count_where,
    max_measure,
    lowest,
    measure_aggregates,
    merge_aggregates,
    total,
    wide_sum_measure,
)
from creditloom.operators.point_in_time import totals_as_of

BEHAVIOUR_KEY = ("loan_id", "status")
ENTRY_COLUMNS = ("operation", "amount", "balance")

# Operations with count and mean amount features, keyed by column name suffix.
_OPERATIONS = {
    "cashwd": "cashwithdrawal",
    "cashdep": "cashdeposit",
    "trin": "transferin",
    "trout": "transferout",
}


def loan_behaviour(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Compute balance, instalment coverage and per-operation features for each loan.

    Loans with no prior transactions are omitted, and input rows are not deduplicated. Despite
    their names, ``sact_int_count`` counts all transactions, and ``negbalcount`` is a flag for
    whether the account was ever overdrawn.
    """
    return behaviour_totals(trans, loan).select(*behaviour_columns())


def loan_behaviour_from_history(history: DataFrame) -> DataFrame:
    """Compute :func:`loan_behaviour` from stored ``transactions_before_loan``, avoiding a join."""
    by_loan = (
        with_duration(history).withColumn("entries", F.lit(1)).groupBy(*BEHAVIOUR_KEY)
    )
    return by_loan.agg(*measure_aggregates(_all_measures())).select(
        *behaviour_columns()
    )


def distinct_loan_behaviour(
    trans: DataFrame, loan: DataFrame, *, count_penalties: bool = False
) -> DataFrame:
    """Compute :func:`loan_behaviour` on deduplicated transactions and loans.

    If ``count_penalties`` is set, ``sact_int_count`` counts only penalty interest transactions.
    """
    measures = dict(_entry_measures())
    columns = ENTRY_COLUMNS
    if count_penalties:
        measures["sact_int_count"] = count_where(is_penalty())
        columns += ("k_symbol",)
    transactions = distinct_history_entries(trans, loan, *columns)
    return _aggregate_totals(transactions, loan.distinct(), measures).select(
        *behaviour_columns()
    )


def behaviour_totals(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Compute the partial aggregates for :func:`loan_behaviour` from a batch of transactions."""
    return _aggregate_totals(
        history_entries(trans, loan, *ENTRY_COLUMNS), loan, _entry_measures()
    )


def merge_behaviour_totals(totals: DataFrame) -> DataFrame:
    """Merge the :func:`behaviour_totals` of multiple batches."""
    return totals.groupBy(*BEHAVIOUR_KEY).agg(*merge_aggregates(_all_measures()))


@built_once
def behaviour_columns() -> tuple[Column | str, ...]:
    """Return the column expressions that derive the features from :func:`behaviour_totals`."""
    operation_columns = []
    for suffix in _OPERATIONS:
        count_col = f"num_{suffix}"
        operation_columns += [
            count_col,
            _mean(f"sum_{suffix}", count_col).alias(f"avg_{suffix}"),
        ]
    return (
        *BEHAVIOUR_KEY,
        "dur",
        "loanpmt",
        _mean("balance_sum", "balance_count").alias("avgbal"),
        "minbal",
        "maxbal",
        _instalment_coverage_ratio().alias("dcovratio"),
        *operation_columns,
        "sact_int_count",
        flag(F.col("minbal") < 0).alias("negbalcount"),
    )


def _aggregate_totals(
    transactions: DataFrame, loan: DataFrame, measures: Measures
) -> DataFrame:
    labelled_loans = loan.drop("amount").withColumn("status", default_label())
    return (
        totals_as_of(transactions, labelled_loans, "account_id", measures)
        .filter(F.isnotnull("entries"))
        .groupBy(*BEHAVIOUR_KEY)
        .agg(*merge_aggregates(measures), *measure_aggregates(_loan_measures()))
    )


def _all_measures() -> Measures:
    return {**_entry_measures(), **_loan_measures()}


@built_once
def _entry_measures() -> Measures:
    balance = F.col("balance")
    amount = F.col("amount")
    measures = {
        "entries": count_measure(),
        "sact_int_count": count_measure(),
        "balance_count": count_measure(balance),
        "balance_sum": wide_sum_measure(balance),
        "minbal": lowest(balance),
        "maxbal": max_measure(balance),
    }
    for suffix, operation in _OPERATIONS.items():
        operation_amount = F.when(F.col("operation") == operation, amount)
        measures[f"num_{suffix}"] = count_measure(operation_amount)
        measures[f"sum_{suffix}"] = wide_sum_measure(operation_amount)
    return measures


@built_once
def _loan_measures() -> Measures:
    """Return measures over rows sharing a loan ID, with payments weighted by transaction count."""
    payments = F.col("payments")
    transaction_count = F.col("entries")
    return {
        "dur": max_measure("duration"),
        "loanpmt": max_measure(payments),
        "lowest_payment": lowest(payments),
        "payment_sum": total(payments * transaction_count),
        "payment_count": total(F.when(payments.isNotNull(), transaction_count)),
    }


def _mean(sum_col: str, count_col: str) -> Column:
    return rounded_ratio(F.col(sum_col), F.col(count_col), 24, 4)


def _instalment_coverage_ratio() -> Column:
    """Divide the mean balance by the mean instalment, using a single exact fraction in cents."""
    # All rows of a loan should have the same payment; if so, the reduced fraction avoids overflow.
    payments_match = F.col("lowest_payment") == F.col("loanpmt")
    payment_sum = F.when(payments_match, F.col("loanpmt")).otherwise(
        F.col("payment_sum")
    )
    payment_count = F.when(payments_match, 1).otherwise(F.col("payment_count"))
    return rounded_ratio(
        F.try_multiply("balance_sum", payment_count * 100),
        F.try_multiply("balance_count", payment_sum * 100),
        30,
        8,
    )
