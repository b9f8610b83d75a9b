"""Pre-loan balance features computed by calendar day, unlike per-transaction behaviour features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.features.history import history_entries
from creditloom.functions.banking import booking_sort_key, is_overdrawn
from creditloom.functions.numbers import WIDE_INTEGER, flag, ratio
from creditloom.operators.frames import filter_not_null, with_optimizer_barrier
from creditloom.operators.measures import Measure, max_measure, lowest, total
from creditloom.operators.point_in_time import totals_as_of


def balance_at_loan_date(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Return the latest transaction with a non-null balance before each loan.

    ``idle_days`` is the number of days between that transaction and the loan date.
    """
    transactions = with_optimizer_barrier(
        _get_balance_history(trans, loan).withColumn("booked", booking_sort_key())
    )
    measures = {"booked": max_measure("booked"), "entry_date": max_measure("date")}
    for name in ("trans_id", "balance"):
        measures[name] = Measure(_latest_value(name), _latest_value)
    return totals_as_of(
        transactions, _select_distinct_loans(loan), "account_id", measures
    ).select(
        "loan_id",
        "trans_id",
        "entry_date",
        "balance",
        F.datediff("date", "entry_date").alias("idle_days"),
    )


def time_weighted_balance(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Compute average end-of-day balance and days overdrawn from first transaction to loan date.

    No rows are generated for days without transactions. Each delta applies to every day from its
    date until the loan date, so the sum of daily values is derived from running totals of deltas.
    """
    closing_balances = (
        _get_balance_history(trans, loan)
        .groupBy("account_id", "date", "cutoff")
        .agg(F.max_by("balance", "trans_id").alias("balance"))
    )
    metrics = {
        "balance": F.col("balance").cast(WIDE_INTEGER),
        "overdrawn": flag(is_overdrawn()),
    }
    window = Window.partitionBy("account_id").orderBy("date")
    daily_deltas = closing_balances.withColumns(
        {
            f"{name}_change": expr - F.lag(expr, 1, 0).over(window)
            for name, expr in metrics.items()
        }
    )
    measures = {"first_day": lowest("date")}
    for name in metrics:
        delta = F.col(f"{name}_change")
        measures[f"{name}_level"] = total(delta)
        measures[f"{name}_dated"] = total(delta * F.unix_date("date"))
    loan_totals = filter_not_null(
        totals_as_of(
            daily_deltas, _select_distinct_loans(loan), "account_id", measures
        ),
        "first_day",
    )

    def sum_over_days(name: str) -> Column:
        return F.col(f"{name}_level") * F.unix_date("date") - F.col(f"{name}_dated")

    period_days = F.datediff("date", "first_day")
    return loan_totals.select(
        "loan_id",
        period_days.alias("period_days"),
        ratio(sum_over_days("balance"), period_days).alias("avg_daily_balance"),
        sum_over_days("overdrawn").cast("int").alias("days_negative"),
    )


def _latest_value(name: str) -> Column:
    return F.max_by(name, "booked")


def _get_balance_history(trans: DataFrame, loan: DataFrame) -> DataFrame:
    return history_entries(
        filter_not_null(trans, "balance"), loan, "trans_id", "balance"
    )


def _select_distinct_loans(loan: DataFrame) -> DataFrame:
    return loan.select("loan_id", "account_id", "date").distinct()
