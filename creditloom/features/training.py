"""Standard and corrected versions of the labelled loan-default training set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.bank import Bank
from creditloom.features.behaviour import distinct_loan_behaviour
from creditloom.features.districts import district_debt_service, district_demographics
from creditloom.functions.banking import age_bracket, is_owner
from creditloom.functions.dates import completed_age
from creditloom.functions.numbers import flag
from creditloom.operators.frames import with_optimizer_barrier, replicate_rows
from creditloom.operators.skew import bounded_join, adaptive_skew_join

LABEL = "status"

# Feature columns of the training set, in output order.
FEATURES = (
    "dur",
    "loanpmt",
    "avgbal",
    "minbal",
    "maxbal",
    "dcovratio",
    "num_cashwd",
    "avg_cashwd",
    "num_cashdep",
    "avg_cashdep",
    "num_trin",
    "avg_trin",
    "num_trout",
    "avg_trout",
    "sact_int_count",
    "negbalcount",
    "ccflag",
    "acholders",
    "yearswbank",
    "gender",
    "aplicant_age",
    "agebracket",
    "gds",
    "urbanratio",
    "avgsal",
    "avgunemprate",
    "selfemprate",
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name != "gender")


def training_dataset(
    behaviour: DataFrame, accounts: DataFrame, applicants: DataFrame
) -> DataFrame:
    """Assemble the label and the 27 features from the tables of a ``FeatureSet``.

    ``accounts`` must include the prior ``cards`` count, and ``applicants`` the district
    debt-service ratio. Each loan has one row per applicant and prior card. Loans with no
    transaction history, account features or applicant are dropped.
    """
    loans = (
        with_optimizer_barrier(behaviour)
        .join(accounts, "loan_id")
        .join(applicants, "loan_id")
    )
    features = _with_age_bracket(loans).withColumn("ccflag", flag(F.isnotnull("cards")))
    return replicate_rows(features, F.col("cards"), "card").select(LABEL, *FEATURES)


def corrected_training_dataset(bank: Bank, loan: DataFrame | None = None) -> DataFrame:
    """Build the training set with a ``loan_id`` column and at most one row per loan.

    Records are deduplicated, and the applicant is the known owner with the lowest client id.
    ``acholders`` is the actual holder count, ``sact_int_count`` the penalty transaction count, and
    ``aplicant_age`` is in completed years. Pass a bank cleaned with ``corrected=True``, so that
    malformed district statistics are null instead of zero.

    If given, ``loan`` replaces ``bank.loan``, except that ``gds`` still uses the bank's loans.
    """
    loan = bank.loan if loan is None else loan
    deduplicated_bank = Bank(lambda table_name: bank.table(table_name).distinct())
    demographics = district_demographics(bank.district)
    debt_service = district_debt_service(deduplicated_bank, demographics).drop(
        "urbanratio"
    )
    districts = demographics.join(debt_service, "district_id")

    openings = deduplicated_bank.account.select(
        "account_id", F.col("date").alias("opened")
    )
    account_holders = _account_holders(bank).join(openings, "account_id")
    applicants = adaptive_skew_join(
        account_holders, deduplicated_bank.client, "client_id"
    )
    accounts = bounded_join(applicants, districts, "district_id", bound=demographics)
    loan_dates = loan.distinct().select("loan_id", "account_id", "date")
    loans = adaptive_skew_join(loan_dates, accounts, "account_id")
    enriched_loans = loans.withColumns(
        {
            "ccflag": flag(F.col("first_card") < F.col("date")),
            "yearswbank": F.datediff("date", "opened"),
            "aplicant_age": completed_age("date", "birth_date"),
        }
    )
    behaviour = distinct_loan_behaviour(bank.trans, loan, count_penalties=True)
    features = with_optimizer_barrier(behaviour).join(enriched_loans, "loan_id")
    return _with_age_bracket(features).select("loan_id", LABEL, *FEATURES)


def _account_holders(bank: Bank) -> DataFrame:
    """Return each account's known holder count, lowest owner id and earliest card issue date."""
    first_cards = bank.card.groupBy("disp_id").agg(F.min("issued").alias("first_card"))
    holders = (
        adaptive_skew_join(bank.disp, first_cards, "disp_id", "left")
        .groupBy("account_id", "client_id")
        .agg(
            F.max(is_owner(F.trim("type"))).alias("owns"),
            F.min("first_card").alias("first_card"),
        )
    )
    return (
        adaptive_skew_join(
            holders, bank.client.select("client_id").distinct(), "client_id"
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("acholders"),
            F.min(F.when(F.col("owns"), F.col("client_id"))).alias("client_id"),
            F.min("first_card").alias("first_card"),
        )
    )


def _with_age_bracket(df: DataFrame) -> DataFrame:
    return df.withColumn("agebracket", age_bracket(F.col("aplicant_age")))
