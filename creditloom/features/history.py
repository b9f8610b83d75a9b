"""Pre-loan history: an account's transactions dated strictly before the loan date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.banking import default_label, is_overdrawn
from creditloom.functions.numbers import flag
from creditloom.operators.copies import deduplicate_with_minimal_shuffle
from creditloom.operators.measures import Measures, measure_aggregates, merge_aggregates
from creditloom.operators.point_in_time import join_before, with_next_anchor_cutoff
from creditloom.operators.skew import salted_join

_MIN_DAY = -(1 << 31)


def transactions_before_loan(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Return one row per loan row and pre-loan transaction, with the loan terms and 0/1 label.

    ``dur`` is the loan duration in years. A transaction repeats for each later loan on its account.
    """
    loan_terms = loan.select(
        "account_id",
        "loan_id",
        F.col("date").alias("ldate"),
        (F.col("duration").cast("decimal(10,0)") / 12)
        .cast("decimal(14,4)")
        .alias("dur"),
        "payments",
        default_label().alias("status"),
    )
    transactions = trans.drop("account")
    return join_before(transactions, loan_terms, "account_id", "ldate").select(
        *transactions.columns,
        *loan_terms.columns[1:],
        flag(is_overdrawn()).alias("negbalflag"),
    )


def get_loan_history(trans: DataFrame, loan: DataFrame, loan_id: int) -> DataFrame:
    """Return :func:`transactions_before_loan` for a single loan."""
    selected_loan = loan.filter(F.col("loan_id") == loan_id)
    # Literal bounds are pushed down to the scan, which can then skip other accounts' row groups.
    min_id, max_id = selected_loan.select(
        F.min("account_id"), F.max("account_id")
    ).first()
    transactions = trans.filter(F.col("account_id").between(min_id, max_id))
    return transactions_before_loan(transactions, selected_loan)


def with_duration(history: DataFrame) -> DataFrame:
    """Add the loan's ``duration`` in months to the output of :func:`transactions_before_loan`."""
    return history.withColumn("duration", F.round(F.col("dur") * 12).cast("int"))


def history_entries(trans: DataFrame, loan: DataFrame, *columns: str) -> DataFrame:
    """Return each transaction row that precedes any loan on its account once, with a ``cutoff``."""
    return with_next_anchor_cutoff(
        trans.select("account_id", "date", *columns), loan, "account_id"
    )


def distinct_history_entries(
    trans: DataFrame, loan: DataFrame, *columns: str
) -> DataFrame:
    """Return :func:`history_entries` after deduplicating the transactions."""
    deduplicated = deduplicate_with_minimal_shuffle(
        trans.select("trans_id", "account_id", "date", *columns), "trans_id"
    )
    return history_entries(deduplicated, loan, "trans_id", *columns)


def monthly_history(
    transactions: DataFrame, loan: DataFrame, measures: Measures
) -> DataFrame:
    """Aggregate pre-loan transactions by loan and calendar ``month``, omitting empty months.

    Each row includes the loan's ``duration``, ``payments`` and 0/1 ``status``. Each loan joins to
    its account's monthly totals on a sentinel day, and to its own month's running total by date.
    """
    month = F.trunc("date", "month").alias("month")
    cutoff = F.col("cutoff")
    window = Window.partitionBy("account_id", "month").orderBy(cutoff)
    running_totals = {
        name: measure.merge(name).over(window) for name, measure in measures.items()
    }
    last_day = F.least(F.date_sub("next_cutoff", 1), F.last_day("month"))
    day_keys = F.when(F.isnull("next_cutoff"), F.array(F.lit(_MIN_DAY))).otherwise(
        F.sequence(F.unix_date(cutoff), F.unix_date(last_day))
    )
    monthly_totals = (
        transactions.groupBy("account_id", "cutoff", month)
        .agg(*measure_aggregates(measures))
        .withColumns({**running_totals, "next_cutoff": F.lead(cutoff).over(window)})
        .withColumn("day", F.explode(day_keys))
    )
    loan_terms = loan.select(
        *("loan_id", "account_id", "date", "duration", "payments"),
        default_label().alias("status"),
        F.explode(F.array(F.lit(_MIN_DAY), F.unix_date("date"))).alias("day"),
    )
    return (
        salted_join(loan_terms, monthly_totals, ["account_id", "day"])
        .filter(cutoff <= F.col("date"))
        .groupBy("loan_id", "month")
        .agg(*_loan_terms(), *merge_aggregates(measures))
    )


def aggregate_history_by_month(history: DataFrame, measures: Measures) -> DataFrame:
    """Compute :func:`monthly_history` from the output of :func:`transactions_before_loan`."""
    by_month = with_duration(history).groupBy(
        "loan_id", F.trunc("date", "month").alias("month")
    )
    return by_month.agg(*_loan_terms(), *measure_aggregates(measures))


def _loan_terms() -> list[Column]:
    return [F.max(name).alias(name) for name in ("duration", "payments", "status")]
