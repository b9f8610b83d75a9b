"""Compare instalments due with repayments, at account level because repayments have no loan ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.dates import month_number, month_start
from creditloom.functions.numbers import flag, zero_if_null
from creditloom.operators.frames import filter_dated, filter_not_null, union_by_name

WORST_STAGE = 3


def loan_arrears_by_month(loan: DataFrame, trans: DataFrame) -> DataFrame:
    """Compute the amount due, amount paid and cumulative arrears per account and month.

    Months range from an account's first instalment to its last, capped at the latest transaction
    date in the ledger. ``trans`` must have been cleaned with ``exact_money``.
    """
    repayments = (
        filter_dated(trans.filter(F.col("k_symbol") == "loanpmt"), "account_id")
        .select("trans_id", "account_id", month_number("date").alias("since"), "amount")
        .distinct()
    )
    events = (
        union_by_name([_instalment_deltas(loan), repayments])
        .groupBy("account_id", "since")
        .agg(F.sum("change").alias("change"), F.sum("amount").alias("paid"))
    )
    since = F.col("since")
    account_window = Window.partitionBy("account_id")
    change_month = F.when(F.isnotnull("change"), since)
    ledger_end = trans.select(month_number(F.max("date"))).scalar()
    # Each row covers the months from one event (inclusive) to the next (exclusive).
    intervals = events.withColumn("ledger_end", ledger_end).withColumns(
        {
            "due": F.sum("change").over(account_window.orderBy(since)),
            "through": F.least(
                F.lead(since).over(account_window.orderBy(since)) - 1, "ledger_end"
            ),
            "in_term": (since >= F.min(change_month).over(account_window))
            & (since < F.max(change_month).over(account_window)),
        }
    )
    account_months = (
        intervals.filter(F.col("in_term") & (since <= F.col("ledger_end")))
        .withColumn("month", F.explode(F.sequence(since, "through")))
        .select(
            "account_id",
            month_start(F.col("month")).alias("month_start"),
            F.col("due").cast("decimal(22,2)"),
            zero_if_null(F.when(F.col("month") == since, F.col("paid"))).alias("paid"),
        )
    )
    arrears = F.sum(F.col("due") - F.col("paid")).over(
        account_window.orderBy("month_start")
    )
    return account_months.withColumn("arrears", arrears.cast("decimal(24,2)"))


def repayable_loans(loan: DataFrame) -> DataFrame:
    """Return deduplicated loans with an account, a date, and a positive duration and payment."""
    has_instalments = (F.col("duration") > 0) & (F.col("payments") > 0)
    loans = filter_not_null(loan, "account_id", "date").filter(has_instalments)
    return loans.drop("amount", "status").distinct()


def with_arrears_stage(arrears: DataFrame) -> DataFrame:
    """Filter :func:`loan_arrears_by_month` output to months with an amount due and add ``stage``.

    The stage is the number of full instalments overdue, from 0 up to a cap of 3.
    """
    due = F.col("due")
    stage = sum(flag(F.col("arrears") >= due * n) for n in range(1, WORST_STAGE + 1))
    return arrears.filter(due > 0).withColumn("stage", stage)


def arrears_roll_rates(arrears: DataFrame) -> DataFrame:
    """Compute transition rates between :func:`with_arrears_stage` stages in consecutive months."""
    account_window = Window.partitionBy("account_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(account_window) == F.add_months(
        "month_start", -1
    )
    transitions = (
        with_arrears_stage(arrears)
        .select(
            F.lag("stage").over(account_window).alias("from_stage"),
            F.col("stage").alias("to_stage"),
            is_consecutive.alias("successive"),
        )
        .filter("successive")
        .groupBy("from_stage", "to_stage")
        .agg(F.count("*").alias("moves"))
    )
    from_stage_total = F.sum("moves").over(Window.partitionBy("from_stage"))
    return transitions.withColumn("share", F.col("moves") / from_stage_total)


def arrears_vintage_curves(arrears: DataFrame) -> DataFrame:
    """Compute the cumulative serious delinquency rate by vintage and months on book.

    An account's ``vintage`` is the year of its first instalment in :func:`loan_arrears_by_month`.
    ``accounts`` counts the accounts still observed at ``months_on_book``, and ``ever_behind``
    counts those that had been at least three instalments overdue at any point up to then.
    """
    due = F.col("due")
    running_window = Window.partitionBy("account_id").orderBy("month_start")
    is_seriously_delinquent = (due > 0) & (F.col("arrears") >= due * WORST_STAGE)
    account_months = arrears.select(
        F.year(F.min("month_start").over(running_window)).alias("vintage"),
        F.row_number().over(running_window).alias("months_on_book"),
        F.max(is_seriously_delinquent).over(running_window).alias("fell_behind"),
    )
    account_count = F.count("*")
    delinquent_count = F.count_if("fell_behind")
    return account_months.groupBy("vintage", "months_on_book").agg(
        account_count.alias("accounts"),
        delinquent_count.alias("ever_behind"),
        (delinquent_count / account_count).alias("share"),
    )


def _instalment_deltas(loan: DataFrame) -> DataFrame:
    """Emit two deltas per loan: +payment the month after origination, -payment after the term."""
    payments = F.col("payments")
    duration = F.col("duration")
    first_month = month_number("date") + 1
    deltas = F.array(
        F.struct(first_month.alias("since"), payments.alias("change")),
        F.struct((first_month + duration).alias("since"), (-payments).alias("change")),
    )
    return repayable_loans(loan).select("account_id", F.inline(deltas))
