"""Validate loan records and report why loans are excluded from the training set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.features.districts import owner_profiles
from creditloom.features.feature_set import FeatureSet
from creditloom.features.holders import account_features_with_card_counts
from creditloom.functions.banking import KNOWN_STATUSES, default_label, has_status
from creditloom.functions.numbers import zero_if_null
from creditloom.operators.skew import bounded_join, adaptive_skew_join


def loan_record_violations(loan: DataFrame, account: DataFrame) -> DataFrame:
    """Return one row per loan and violated rule. Valid loans produce no rows."""
    opening_dates = account.groupBy("account_id").agg(
        F.max("date").alias("opened"), F.lit(True).alias("known")
    )
    amount = F.col("amount")
    duration = F.col("duration")
    payments = F.col("payments")
    has_positive_terms = F.coalesce(
        (amount > 0) & (duration > 0) & (payments > 0), F.lit(False)
    )
    rules = {
        "unknown_account": F.isnull("known"),
        "no_date": F.isnull("date"),
        "before_opening": F.col("date") < F.col("opened"),
        "bad_terms": ~has_positive_terms,
        "amount_mismatch": has_positive_terms
        & (F.abs(amount - duration * payments) > 1),
        "unknown_status": ~has_status(KNOWN_STATUSES),
    }
    violations = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return (
        adaptive_skew_join(loan, opening_dates, "account_id", "left")
        .select("loan_id", F.explode(violations).alias("violation"))
        .filter(F.isnotnull("violation"))
        .distinct()
    )


def training_set_attrition(features: FeatureSet) -> DataFrame:
    """Return each loan's training row count, or the first pipeline step that excludes it."""
    bank = features.bank
    first_trans_dates = bank.trans.groupBy("account_id").agg(
        F.min("date").alias("first_entry")
    )
    accounts = first_trans_dates.join(
        _applicants_per_account(features), "account_id", "left"
    )
    account_features = account_features_with_card_counts(bank).select(
        "loan_id", "cards", F.lit(True).alias("described")
    )
    loans_with_accounts = adaptive_skew_join(
        bank.loan.distinct(), accounts, "account_id", "left"
    )
    loans = loans_with_accounts.join(account_features, "loan_id", "left")
    has_history = F.coalesce(F.col("first_entry") < F.col("date"), F.lit(False))
    outcome = (
        F.when(~has_history, "no_history")
        .when(F.isnull("described"), "no_account_features")
        .when(F.isnull("rated"), "no_applicant")
        .when(F.col("rated") == 0, "no_district_ratio")
        .otherwise("included")
    )
    row_count = F.when(
        outcome == "included", F.col("rated") * F.coalesce("cards", F.lit(1))
    )
    return loans.select(
        "loan_id",
        default_label().alias("status"),
        outcome.alias("outcome"),
        zero_if_null(row_count).alias("training_rows"),
    )


def _applicants_per_account(features: FeatureSet) -> DataFrame:
    """For each account with applicants, count those with district debt-service data (``rated``)."""
    debt_service = features.district_debt_service.select(
        "district_id", F.lit(True).alias("rated")
    )
    district_ids = features.district_demographics.select("district_id")
    districts = district_ids.join(debt_service, "district_id", "left")
    applicants = bounded_join(
        owner_profiles(features.bank), districts, "district_id", district_ids
    )
    return applicants.groupBy("account_id").agg(F.count("rated").alias("rated"))
