"""Borrower income and spending before loan origination. Duplicate records are counted once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.codes import ENTRY_PURPOSES
from creditloom.features.history import distinct_history_entries, monthly_history
from creditloom.functions.banking import inflow, is_penalty, outflow
from creditloom.functions.numbers import zero_if_null, ratio
from creditloom.operators.frames import filter_not_null
from creditloom.operators.measures import (
    count_measure,
    count_where,
    lowest,
    finalize_mean,
    measure_aggregates,
    merge_aggregates,
    mean_measures,
    total,
)
from creditloom.operators.point_in_time import totals_as_of
from creditloom.operators.skew import adaptive_skew_join

WINDOW_DAYS = (30, 90, 180, 365)
CREDIT_PURPOSES = ("loan", "leasing")


def recent_behaviour_windows(
    trans: DataFrame, loan: DataFrame, window_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Aggregate transaction counts, cash flows and balances over each lookback window.

    Every window ends the day before the loan date.
    """
    balance = F.col("balance")
    additive_measures = {
        "entries": count_measure(),
        "penalty_entries": count_where(is_penalty()),
        "inflow": total(inflow()),
        "outflow": total(outflow()),
    }
    measures = {
        **additive_measures,
        "min_balance": lowest(balance),
        **mean_measures("balance", balance),
    }
    daily_totals = (
        distinct_history_entries(trans, loan, "type", "amount", "balance", "k_symbol")
        .filter(F.datediff("cutoff", "date") <= max(window_days))
        .groupBy("account_id", F.col("date").alias("day"))
        .agg(*measure_aggregates(measures))
    )
    loans = filter_not_null(loan, "account_id", "date").select(
        "loan_id", "account_id", "date"
    )
    exploded_windows = F.explode(F.lit(list(window_days)))
    # Both sides have at most one row per account and day, so the date range bounds join fan-out.
    window_totals = (
        daily_totals.join(loans.drop("loan_id").distinct(), "account_id")
        .filter(F.datediff("date", "day").between(1, max(window_days)))
        .withColumn("window_days", exploded_windows)
        .filter(F.datediff("date", "day") <= F.col("window_days"))
        .groupBy("account_id", "date", "window_days")
        .agg(*merge_aggregates(measures))
    )
    loan_windows = loans.distinct().withColumn("window_days", exploded_windows)
    return adaptive_skew_join(
        loan_windows, window_totals, ["account_id", "date", "window_days"], "left"
    ).select(
        "loan_id",
        "window_days",
        *(zero_if_null(name).alias(name) for name in additive_measures),
        "min_balance",
        finalize_mean("balance").alias("avg_balance"),
    )


def payment_purpose_profile(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Pivot transaction counts and sums by purpose into one row per loan with prior activity."""
    purpose = F.coalesce("k_symbol", F.lit("none"))
    measures = {}
    for name in (*ENTRY_PURPOSES.values(), "none"):
        matches_purpose = purpose == name
        measures[f"num_{name}"] = count_where(matches_purpose)
        measures[f"sum_{name}"] = total(
            zero_if_null(F.when(matches_purpose, F.col("amount")))
        )
    transactions = distinct_history_entries(trans, loan, "k_symbol", "amount")
    loans = loan.select("loan_id", "account_id", "date").distinct()
    profiles = totals_as_of(transactions, loans, "account_id", measures)
    return filter_not_null(profiles, "num_none").select("loan_id", *measures)


def standing_order_burden(
    trans: DataFrame, loan: DataFrame, order: DataFrame
) -> DataFrame:
    """Compute the ratio of standing orders to pre-loan monthly income for each loan's account.

    Income is averaged over the months in which the account had at least one transaction.
    """
    loans = loan.distinct()
    transactions = distinct_history_entries(trans, loan, "type", "amount")
    monthly_income = (
        monthly_history(transactions, loans, {"income": total(inflow().cast("double"))})
        .groupBy("loan_id")
        .agg(ratio(zero_if_null(F.sum("income")), F.count("*")).alias("monthly_income"))
    )
    is_credit_payment = F.col("k_symbol").isin(*CREDIT_PURPOSES)
    order_totals = (
        order.select(
            "order_id", "account_id", "amount", is_credit_payment.alias("for_credit")
        )
        .distinct()
        .groupBy("account_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").alias("order_total"),
            F.sum(F.when(F.col("for_credit"), F.col("amount"))).alias("credit_total"),
        )
    )
    loan_orders = adaptive_skew_join(
        loans.select("loan_id", "account_id"), order_totals, "account_id", "left"
    )
    return loan_orders.join(monthly_income, "loan_id", "left").select(
        "loan_id",
        *(
            zero_if_null(name).alias(name)
            for name in ("order_count", "order_total", "credit_total")
        ),
        "monthly_income",
        ratio(zero_if_null("order_total"), F.col("monthly_income")).alias("burden"),
    )
