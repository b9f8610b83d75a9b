"""Prior-debt features for loan applicants, across all the accounts they own."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.banking import is_owner
from creditloom.functions.dates import LAST_YEAR, month_number, month_start
from creditloom.functions.numbers import flag, zero_if_null
from creditloom.operators.frames import filter_dated, filter_not_null, union_by_name
from creditloom.operators.measures import count_measure, max_measure, total
from creditloom.operators.overlap import overlap_terms
from creditloom.operators.point_in_time import totals_as_of, with_next_day_cutoff
from creditloom.operators.skew import adaptive_skew_join
from creditloom.storage.scratch import materialize


def applicant_prior_loans(loan: DataFrame, disp: DataFrame) -> DataFrame:
    """Count the prior loans on each loan's account and on accounts that share an owner with it.

    A prior loan stays open until the end of the month ``duration`` months after its origination.
    ``open_payments`` is the sum of the open loans' instalments.
    """
    loans = (
        filter_dated(loan, "account_id")
        .select(
            "loan_id", F.col("account_id").alias("item"), "date", "duration", "payments"
        )
        .distinct()
    )
    accounts = loans.select("item").distinct()
    owners = (
        filter_not_null(disp.filter(is_owner(F.trim("type"))), "client_id")
        .select(F.col("account_id").alias("item"), F.col("client_id").alias("group"))
        .distinct()
    )
    terms = overlap_terms(accounts, adaptive_skew_join(owners, accounts, "item"))

    events = adaptive_skew_join(_debt_events(loans), terms.members, "item")
    anchors = adaptive_skew_join(
        loans.select("loan_id", "item", "date"), materialize(terms.formula), "item"
    )
    measures = {
        "granted": count_measure("date"),
        "open": total("opens"),
        "instalments": total(F.col("opens") * F.col("payments")),
        "latest": max_measure("date"),
    }
    sign = F.col("sign")
    return (
        totals_as_of(events, anchors, "term", measures)
        .groupBy("loan_id")
        .agg(
            F.sum(sign * zero_if_null("granted")).alias("prior_loans"),
            F.sum(sign * zero_if_null("open")).alias("open_loans"),
            F.sum(sign * zero_if_null("instalments"))
            .cast("decimal(22,2)")
            .alias("open_payments"),
            F.min(F.datediff("date", "latest")).alias("days_since_last"),
        )
    )


def _debt_events(loans: DataFrame) -> DataFrame:
    """Return loan origination and maturity events. Maturity events have a null ``date``."""
    has_valid_duration = F.col("duration") >= 0
    first_closed_month = month_number("date") + F.col("duration") + 1
    originations = with_next_day_cutoff(loans).select(
        "item", "date", "cutoff", "payments", flag(has_valid_duration).alias("opens")
    )
    maturities = loans.filter(
        has_valid_duration & (first_closed_month < (LAST_YEAR + 1) * 12)
    ).select(
        "item",
        month_start(first_closed_month).alias("cutoff"),
        "payments",
        F.lit(-1).alias("opens"),
    )
    return union_by_name([originations, maturities])
