"""Reports on the timing, size and duration of account overdrafts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.features.districts import account_districts
from creditloom.features.history import history_entries, monthly_history
from creditloom.functions.banking import is_overdrawn
from creditloom.operators.frames import filter_not_null
from creditloom.operators.measures import count_where
from creditloom.operators.ordered import with_previous


def negative_balance_report(trans: DataFrame, loan: DataFrame) -> DataFrame:
    """Count overdrawn pre-loan transactions (``negc``) per loan and month, highest count first."""
    measures = {"negc": count_where(is_overdrawn())}
    monthly_counts = monthly_history(
        history_entries(trans, loan, "balance"), loan, measures
    ).select(
        "loan_id",
        F.year("month").alias("year"),
        F.month("month").alias("month"),
        "negc",
    )
    # Most counts are 0. The extra sort keys keep those rows from skewing a single partition.
    return monthly_counts.orderBy(F.desc("negc"), "loan_id", "year", "month")


def overdraft_episodes(trans: DataFrame) -> DataFrame:
    """Return one row per run of consecutive negative-balance transactions on an account.

    ``end_date`` is the date of the transaction that cleared the overdraft, or null if none did.
    """
    balances = filter_not_null(trans, "balance").select(
        "account_id", "date", "trans_id", "balance"
    )
    overdrawn = is_overdrawn()
    lag_exprs = {
        "was_overdrawn": overdrawn,
        "last_in_credit": F.when(~overdrawn, F.col("trans_id")),
    }
    # Gaps and islands: an episode and its clearing transaction share the same last_in_credit.
    episodes = (
        with_previous(balances, "account_id", "trans_id", lag_exprs)
        .filter(overdrawn | F.col("was_overdrawn"))
        .groupBy("account_id", "last_in_credit")
        .agg(
            F.min(F.struct("date", "trans_id")).alias("first"),
            F.max(F.when(~overdrawn, F.col("date"))).alias("end_date"),
            F.count_if(overdrawn).alias("entries"),
            F.min("balance").alias("lowest_balance"),
        )
    )
    return episodes.select(
        "account_id",
        F.col("first.trans_id").alias("first_trans_id"),
        F.col("first.date").alias("start_date"),
        "end_date",
        F.datediff("end_date", "first.date").alias("days_overdrawn"),
        "entries",
        "lowest_balance",
    )


def top_overdrawn_accounts(
    trans: DataFrame, account: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each district's ``top_n`` most overdrawn accounts, breaking ties by lowest ID."""
    overdraft_stats = (
        trans.filter(is_overdrawn())
        .groupBy("account_id")
        .agg(
            F.min("balance").alias("lowest_balance"),
            F.count_distinct("trans_id").alias("negative_entries"),
        )
    )
    rank_window = Window.partitionBy("district_id").orderBy(
        "lowest_balance", "account_id"
    )
    # Spark applies the rank limit in each task before the shuffle, so large districts stay cheap.
    return (
        overdraft_stats.join(
            filter_not_null(account_districts(account), "district_id"), "account_id"
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "district_id", "place", "account_id", "lowest_balance", "negative_entries"
        )
    )
