"""Monthly account cash flow reports. Duplicate records are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.banking import booking_sort_key, inflow, outflow
from creditloom.functions.dates import month_number, month_start
from creditloom.functions.numbers import zero_if_null, whole_units
from creditloom.operators.frames import (
    filter_dated,
    filter_not_null,
    with_optimizer_barrier,
)
from creditloom.operators.skew import adaptive_skew_join


def monthly_account_cashflow(trans: DataFrame) -> DataFrame:
    """Return gap-filled monthly cash flow per account, from its first transaction to its last."""
    transactions = filter_dated(trans, "account_id").select(
        "trans_id",
        "account_id",
        "date",
        "balance",
        inflow().alias("in"),
        outflow().alias("out"),
    )
    sort_key = F.when(F.isnotnull("balance"), booking_sort_key())
    monthly_totals = (
        with_optimizer_barrier(transactions.distinct().withColumn("booked", sort_key))
        .groupBy("account_id", month_number("date").alias("active_month"))
        .agg(
            F.count("*").alias("entries"),
            F.sum("in").alias("inflow"),
            F.sum("out").alias("outflow"),
            F.max_by("balance", "booked").alias("closing_balance"),
            F.min("balance").alias("lowest_balance"),
        )
    )
    month = F.col("active_month")
    account_window = Window.partitionBy("account_id").orderBy(month)
    # Fill gaps by exploding each active month to include the inactive months that follow it.
    all_months = monthly_totals.withColumns(
        {
            "closing_balance": F.last("closing_balance", ignorenulls=True).over(
                account_window
            ),
            "quiet_through": F.coalesce(F.lead(month).over(account_window) - 1, month),
        }
    ).withColumn("month", F.explode(F.sequence(month, "quiet_through")))
    is_active = F.col("month") == month
    return all_months.select(
        "account_id",
        month_start(F.col("month")).alias("month_start"),
        *(
            zero_if_null(F.when(is_active, F.col(name))).alias(name)
            for name in ("entries", "inflow", "outflow")
        ),
        "closing_balance",
        F.when(is_active, F.col("lowest_balance")).alias("lowest_balance"),
    )


def standing_order_execution(order: DataFrame, trans: DataFrame) -> DataFrame:
    """Count the matching transfers and missed months for each standing order.

    Transfers match on account, payee and whole-unit amount. They are aggregated on those keys
    before the join, so orders with the same join keys share the same totals.
    """
    join_keys = ["account_id", "bank", "account", "amount"]
    transfers = trans.filter(F.col("operation") == "transferout")
    execution_stats = (
        filter_not_null(
            with_optimizer_barrier(transfers.select("trans_id", "date", *join_keys)),
            "date",
        )
        .distinct()
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("executions"),
            F.size(F.collect_set(F.trunc("date", "month"))).alias("months_paid"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    orders = order.select(
        "order_id",
        "account_id",
        F.col("bank_to").alias("bank"),
        F.col("account_to").alias("account"),
        whole_units("amount").alias("amount"),
    )
    months_spanned = month_number("last_date") - month_number("first_date") + 1
    return adaptive_skew_join(
        orders.distinct(), execution_stats, join_keys, "left"
    ).select(
        "order_id",
        zero_if_null("executions").alias("executions"),
        zero_if_null("months_paid").alias("months_paid"),
        "first_date",
        "last_date",
        (months_spanned - F.col("months_paid")).cast("int").alias("months_missed"),
    )
