"""Features for a loan's account holders and the cards issued to them before the loan.

Duplicate input rows are counted separately throughout this module.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.cleaning.bank import Bank
from creditloom.functions.banking import is_owner
from creditloom.functions.numbers import flag, zero_if_null
from creditloom.operators.frames import filter_not_null, replicate_rows, union_by_name
from creditloom.operators.measures import Measure, total
from creditloom.operators.point_in_time import totals_as_of, with_next_day_cutoff
from creditloom.operators.skew import many_to_many_join, adaptive_skew_join

_MIN_DATE = date(1800, 1, 1)


def cards_before_loan(bank: Bank) -> DataFrame:
    """Return one row per loan and card previously issued to a known holder of its account."""
    weighted_cards = adaptive_skew_join(
        bank.card, _weight_dispositions(_count_dispositions(bank)), "disp_id"
    )
    cards = replicate_rows(weighted_cards, F.col("holdings"), "copy").select(
        "card_id", "account_id", "issued"
    )
    pairs = many_to_many_join(
        cards, bank.loan.select("loan_id", "account_id", "date"), "account_id"
    )
    return pairs.filter(F.col("issued") < F.col("date")).select(
        "card_id", "loan_id", "account_id"
    )


def account_features(bank: Bank) -> DataFrame:
    """Compute the holder count and account age for each loan with a matching account and holder.

    ``yearswbank`` is in days. ``acholders`` is known holders * owners * max(prior cards, 1), so it
    equals the holder count only when there is one owner and at most one card.
    """
    return account_features_with_card_counts(bank).drop("cards")


def account_features_with_card_counts(bank: Bank) -> DataFrame:
    """Compute :func:`account_features` plus the prior ``cards`` count, without a card-loan join.

    Loans are joined once to per-account running totals. Everything except cards is given a
    sentinel minimum date, so it counts regardless of the loan date.
    """
    min_date = F.lit(_MIN_DATE)
    card_events = with_next_day_cutoff(
        bank.card.select("disp_id", F.col("issued").alias("date"))
    )
    # A null-cutoff row represents the disposition itself, so dispositions are joined only once.
    daily_cards = union_by_name(
        [filter_not_null(card_events, "cutoff"), bank.disp.select("disp_id")]
    )
    daily_cards = daily_cards.groupBy("disp_id", "cutoff").agg(
        F.count("cutoff").alias("issues")
    )
    dispositions = adaptive_skew_join(
        _count_dispositions(bank), daily_cards, "disp_id", "left"
    )
    # A duplicated account id can have several opening dates, but the date range bounds how many.
    openings = bank.account.groupBy("account_id", F.col("date").alias("opened")).count()
    openings = openings.select(
        "account_id", F.struct("opened", "count").alias("opening")
    )
    events = union_by_name([dispositions, openings]).withColumn(
        "cutoff", F.coalesce("cutoff", min_date)
    )

    is_card = zero_if_null("issues") > 0
    weight = F.col("disp_rows") * F.col("client_rows")
    measures = {
        "holders": total(F.when(~is_card, weight)),
        "owners": total(F.when(~is_card, F.col("owner_rows"))),
        "cards": total(F.when(is_card, weight * F.col("issues"))),
        "openings": Measure(F.collect_list("opening"), F.max),
    }
    loans = bank.loan.select("loan_id", "account_id", F.col("date").alias("granted"))
    loans = loans.withColumn("date", F.coalesce("granted", min_date))
    account_stats = (
        totals_as_of(events, loans, "account_id", measures)
        .select("*", F.posexplode_outer("openings").alias("place", "opening"))
        .groupBy("loan_id", F.datediff("granted", "opening.opened").alias("yearswbank"))
        .agg(
            F.sum(F.col("opening.count") * F.col("holders") * F.col("owners")).alias(
                "holdings"
            ),
            F.sum(F.when(zero_if_null("place") == 0, F.col("cards"))).alias("cards"),
        )
    )
    card_count = F.when(
        F.isnotnull("loan_id"), F.sum("cards").over(Window.partitionBy("loan_id"))
    )
    return filter_not_null(
        account_stats.withColumn("cards", card_count), "holdings"
    ).select(
        "loan_id",
        (F.col("holdings") * F.coalesce("cards", F.lit(1))).alias("acholders"),
        "yearswbank",
        "cards",
    )


def loan_overview(bank: Bank, cards: DataFrame) -> DataFrame:
    """Return one row per loan, account holder and matching row of :func:`cards_before_loan`.

    Loans with no matching account, holder or prior card are kept, with nulls in those columns.
    """
    clients = bank.client.select("client_id", F.col("client_id").alias("c_id"))
    accounts = bank.account.select(
        "account_id", F.col("account_id").alias("known_account")
    )
    dispositions = bank.disp.select("account_id", "client_id")
    holders = many_to_many_join(dispositions, clients, "client_id", "left").drop(
        "client_id"
    )
    account_holders = many_to_many_join(accounts, holders, "account_id", "left")
    loans = many_to_many_join(bank.loan, account_holders, "account_id", "left")
    return many_to_many_join(loans, cards.drop("account_id"), "loan_id", "left").select(
        "c_id",
        F.col("known_account").alias("account_id"),
        "loan_id",
        "date",
        F.col("amount").alias("amt"),
        F.col("duration").alias("dur"),
        F.col("payments").alias("pmt"),
        "status",
        "card_id",
    )


def _weight_dispositions(dispositions: DataFrame) -> DataFrame:
    """Keep dispositions with a matching client, weighted by disposition rows * client rows."""
    weight = (F.col("disp_rows") * F.col("client_rows")).alias("holdings")
    return filter_not_null(dispositions, "client_rows").select(
        "disp_id", "account_id", weight
    )


def _count_dispositions(bank: Bank) -> DataFrame:
    """Return each distinct disposition with its disposition, owner and client row counts."""
    disp_counts = (
        filter_not_null(bank.disp, "client_id", "account_id")
        .groupBy("disp_id", "client_id", "account_id")
        .agg(
            F.count("*").alias("disp_rows"),
            F.sum(flag(is_owner("type"))).alias("owner_rows"),
        )
    )
    client_counts = bank.client.groupBy("client_id").agg(
        F.count("*").alias("client_rows")
    )
    return adaptive_skew_join(disp_counts, client_counts, "client_id", "left")
