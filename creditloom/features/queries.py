"""Entry points that compute loan features from the raw tables in ``source``.

Functions that take a ``target`` overwrite their output table in that warehouse and return a
DataFrame that reads it back.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.bank import Bank
from creditloom.features import (
    activity,
    balances,
    districts,
    holders,
    prior_loans,
    solvency,
    training,
)
from creditloom.features.feature_set import OUTPUT_TABLE_NAMES, FeatureSet
from creditloom.storage.scratch import materialize
from creditloom.storage.warehouse import Warehouse


def district_demographics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``demos``: the five district statistics used by the features."""
    return _build_and_store(spark, source, target, "district_demographics")


def cards_before_loan(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``client_cc``: cards issued to the account holders before each loan."""
    return _build_and_store(spark, source, target, "cards_before_loan")


def transactions_before_loan(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``trxb4loan``: the account's transactions before each loan."""
    return _build_and_store(spark, source, target, "transactions_before_loan")


def client_demographics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``client_demos``: every client with home-district demographics."""
    return _build_and_store(spark, source, target, "client_demographics")


def account_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``act_f``: holder count and account age per loan."""
    return _build_and_store(spark, source, target, "account_features")


def applicant_features(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``client_f``: gender, age and home district of each loan's applicants."""
    return _build_and_store(spark, source, target, "applicant_features")


def district_debt_service(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``distrtict_gds``: the ratio of mean instalment to average salary per district."""
    return _build_and_store(spark, source, target, "district_debt_service")


def monthly_solvency_ratios(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``loanratios``: coverage and solvency ratios over the months before each loan."""
    return _build_and_store(spark, source, target, "monthly_solvency_ratios")


def loan_behaviour(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``loanratios1``: account balances and activity before each loan."""
    return _build_and_store(spark, source, target, "loan_behaviour")


def training_dataset(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``mldataset_1``: the labelled loan-default training set."""
    return _build_and_store(spark, source, target, "training_dataset")


def corrected_training_dataset(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``corrected_training_set``: one row per ``loan_id``, with corrected counts and ages."""
    df = training.corrected_training_dataset(
        Bank.from_raw(spark, source, corrected=True)
    )
    return Warehouse(spark, target).replace("corrected_training_set", df)


def loan_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return every loan with its account holders and previously issued cards."""
    bank = Bank.from_raw(spark, source)
    return holders.loan_overview(bank, holders.cards_before_loan(bank))


def fill_null_ratios(spark: SparkSession, source: str) -> DataFrame:
    """Return the solvency ratios, imputing nulls with each ratio's mean over all loans."""
    ratios = FeatureSet(Bank.from_raw(spark, source)).monthly_solvency_ratios
    return solvency.fill_null_ratios(materialize(ratios))


def balance_at_loan_date(spark: SparkSession, source: str) -> DataFrame:
    """Return the last known balance before each loan."""
    bank = Bank.from_raw(spark, source)
    return balances.balance_at_loan_date(bank.trans, bank.loan)


def time_weighted_balance(spark: SparkSession, source: str) -> DataFrame:
    """Compute the average daily balance and the number of days overdrawn before each loan."""
    bank = Bank.from_raw(spark, source)
    return balances.time_weighted_balance(bank.trans, bank.loan)


def recent_behaviour_windows(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate account activity over 30, 90, 180 and 365-day lookback windows for each loan."""
    bank = Bank.from_raw(spark, source)
    return activity.recent_behaviour_windows(bank.trans, bank.loan)


def payment_purpose_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count and sum the transactions before each loan by payment purpose."""
    bank = Bank.from_raw(spark, source)
    return activity.payment_purpose_profile(bank.trans, bank.loan)


def standing_order_burden(spark: SparkSession, source: str) -> DataFrame:
    """Compute each borrower's standing orders as a share of pre-loan monthly income."""
    bank = Bank.from_raw(spark, source)
    return activity.standing_order_burden(bank.trans, bank.loan, bank.order)


def point_in_time_debt_service(spark: SparkSession, source: str) -> DataFrame:
    """Compute the debt-service ratio of each loan's district, using prior loans only."""
    bank = Bank.from_raw(spark, source)
    return districts.point_in_time_debt_service(
        bank, FeatureSet(bank).district_demographics
    )


def applicant_prior_loans(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the prior loans of each loan's applicants across all their accounts."""
    bank = Bank.from_raw(spark, source)
    return prior_loans.applicant_prior_loans(bank.loan, bank.disp)


def _build_and_store(
    spark: SparkSession, source: str, target: str | None, table: str
) -> DataFrame:
    df = getattr(FeatureSet(Bank.from_raw(spark, source)), table)
    return Warehouse(spark, target).replace(OUTPUT_TABLE_NAMES[table], df)
