"""Reconciliation of stored ledger balances against transaction amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.banking import is_deposit
from creditloom.operators.ordered import with_previous


def ledger_balance_breaks(trans: DataFrame) -> DataFrame:
    """Return entries whose balance differs from the previous balance plus their signed amount.

    Pass a ledger that was cleaned with ``exact_money``, since rounding alone would cause breaks.
    """
    amount = F.col("amount")
    entries = trans.select(
        "trans_id",
        "account_id",
        "date",
        "balance",
        F.when(is_deposit(), amount).otherwise(-amount).alias("change"),
    )
    lag_cols = {"previous": F.struct("trans_id", "balance")}
    expected = (F.col("previous.balance") + F.col("change")).cast("decimal(14,2)")
    return (
        with_previous(entries, "account_id", "trans_id", lag_cols)
        .filter(F.col("balance") != expected)
        .select(
            "trans_id",
            "account_id",
            "date",
            F.col("previous.trans_id").alias("previous_trans_id"),
            "balance",
            expected.alias("expected_balance"),
            (F.col("balance") - expected).cast("decimal(14,2)").alias("difference"),
        )
    )
