"""Borrower graph in which two known accounts are connected if a client has access to both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.bank import Bank
from creditloom.functions.banking import BAD_STATUSES, has_status
from creditloom.functions.numbers import zero_if_null
from creditloom.operators.distances import nearest_source
from creditloom.operators.frames import filter_not_null
from creditloom.operators.graph import connected_components, with_component
from creditloom.operators.skew import adaptive_skew_join
from creditloom.storage.scratch import materialize


def connected_borrower_groups(bank: Bank) -> DataFrame:
    """Return each account's connected component with its size, loan counts and total amount lent.

    ``group_id`` is the component's minimum account id. An isolated account forms its own group.
    """
    is_bad = has_status(BAD_STATUSES).alias("bad")
    loans = bank.loan.select("loan_id", "account_id", "amount", is_bad)
    exposure = (
        loans.distinct()
        .groupBy(F.col("account_id").alias("node"))
        .agg(
            F.count("*").alias("loans"),
            F.count_if("bad").alias("bad_loans"),
            F.sum("amount").alias("amount"),
        )
    )
    members = with_component(
        _account_nodes(bank.account), connected_components(_links(bank))
    )
    totals = [
        zero_if_null(F.sum(name)).alias(f"group_{name}")
        for name in exposure.columns[1:]
    ]
    groups = (
        members.join(exposure, "node", "left")
        .groupBy("component")
        .agg(F.count("*").alias("group_accounts"), *totals)
    )
    return adaptive_skew_join(members, groups, "component").select(
        F.col("node").alias("account_id"),
        F.col("component").alias("group_id"),
        *groups.columns[1:],
    )


def distance_to_default(bank: Bank) -> DataFrame:
    """For each account, return the nearest account with a bad loan and the hop count to it.

    Both are null if no account with a bad loan is reachable.
    """
    accounts = _account_nodes(bank.account)
    defaulted = accounts.join(
        _account_nodes(bank.loan.filter(has_status(BAD_STATUSES))), "node"
    )
    return accounts.join(
        nearest_source(_links(bank), defaulted), "node", "left"
    ).select(
        F.col("node").alias("account_id"),
        "hops",
        F.col("source").alias("source_account_id"),
    )


def _account_nodes(df: DataFrame) -> DataFrame:
    return (
        filter_not_null(df, "account_id")
        .select(F.col("account_id").alias("node"))
        .distinct()
    )


def _links(bank: Bank) -> DataFrame:
    links = filter_not_null(bank.disp, "client_id").select(
        F.col("account_id").alias("node"), F.col("client_id").alias("hub")
    )
    return materialize(
        adaptive_skew_join(links.distinct(), _account_nodes(bank.account), "node")
    )
