"""Entry points for reports built from the raw tables in ``source``."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.bank import Bank
from creditloom.cleaning.tables import clean_trans
from creditloom.features.history import get_loan_history
from creditloom.features.queries import corrected_training_dataset, training_dataset
from creditloom.reports import (
    arrears,
    cashflow,
    deciles,
    inspection,
    overdrafts,
    portfolio,
    profiles,
    sketches,
)
from creditloom.sources.tables import read_table


def preview_orders(spark: SparkSession, source: str, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of the cleaned standing orders."""
    return Bank.from_raw(spark, source).order.limit(num_rows)


def household_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the standing orders for household payments."""
    return inspection.filter_orders_by_purpose(
        Bank.from_raw(spark, source).order, "household"
    )


def order_symbol_inspection(spark: SparkSession, source: str) -> DataFrame:
    """Inspect standing order purposes for hidden or extra characters."""
    return inspection.order_symbol_inspection(Bank.from_raw(spark, source).order)


def birth_number_inspection(spark: SparkSession, source: str) -> DataFrame:
    """Compare each birth number parsed as a plain date with its decoded gender and birth date."""
    return inspection.birth_number_inspection(read_table(spark, source, "raw_client"))


def district_unemployment(spark: SparkSession, source: str) -> DataFrame:
    """Return each district's unemployment rates, malformed rate count and client count."""
    raw_district = read_table(spark, source, "raw_district")
    return inspection.district_unemployment(
        raw_district, Bank.from_raw(spark, source).client
    )


def distinct_payment_symbols(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct payment purposes in the ledger and in the pre-loan history."""
    bank = Bank.from_raw(spark, source)
    return inspection.distinct_payment_symbols(bank.trans, bank.loan)


def transfers_out_before_loan(spark: SparkSession, source: str) -> DataFrame:
    """Return the outgoing transfers made before each loan."""
    bank = Bank.from_raw(spark, source)
    return inspection.operations_before_loan(bank.trans, bank.loan, "transferout")


def loan_history_lookup(
    spark: SparkSession, source: str, loan_id: int = 5126
) -> DataFrame:
    """Return the transaction history for a single loan."""
    bank = Bank.from_raw(spark, source)
    return get_loan_history(bank.trans, bank.loan, loan_id)


def negative_balance_report(spark: SparkSession, source: str) -> DataFrame:
    """Count overdrawn pre-loan transactions per loan and month, highest count first."""
    bank = Bank.from_raw(spark, source)
    return overdrafts.negative_balance_report(bank.trans, bank.loan)


def overdraft_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return each overdraft episode with its lowest balance and duration."""
    return overdrafts.overdraft_episodes(Bank.from_raw(spark, source).trans)


def top_overdrawn_accounts(
    spark: SparkSession, source: str, top_n: int = 10
) -> DataFrame:
    """Return each district's ``top_n`` most overdrawn accounts."""
    bank = Bank.from_raw(spark, source)
    return overdrafts.top_overdrawn_accounts(bank.trans, bank.account, top_n)


def monthly_account_cashflow(spark: SparkSession, source: str) -> DataFrame:
    """Return gap-filled monthly cash flows and balances for each account."""
    return cashflow.monthly_account_cashflow(Bank.from_raw(spark, source).trans)


def standing_order_execution(spark: SparkSession, source: str) -> DataFrame:
    """Count the executions and missed months for each standing order."""
    bank = Bank.from_raw(spark, source)
    return cashflow.standing_order_execution(bank.order, bank.trans)


def loan_arrears_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Compute the amount due, amount paid and cumulative arrears per account and month."""
    trans = clean_trans(read_table(spark, source, "raw_trans"), exact_money=True)
    return arrears.loan_arrears_by_month(Bank.from_raw(spark, source).loan, trans)


def arrears_roll_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute month-to-month transition rates between arrears stages."""
    return arrears.arrears_roll_rates(loan_arrears_by_month(spark, source))


def arrears_vintage_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute the cumulative serious delinquency rate by vintage and months on book."""
    return arrears.arrears_vintage_curves(loan_arrears_by_month(spark, source))


def regional_loan_book(spark: SparkSession, source: str) -> DataFrame:
    """Roll up loan volume and defaults by region, district and origination year, with subtotals."""
    return portfolio.regional_loan_book(Bank.from_raw(spark, source))


def default_rate_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Build a default rate cube over gender, age bracket, card ownership and overdraft history."""
    return portfolio.default_rate_by_segment(corrected_training_dataset(spark, source))


def default_rate_by_decile(spark: SparkSession, source: str) -> DataFrame:
    """Compute default rates by decile for the main affordability features."""
    return deciles.default_rate_by_decile(corrected_training_dataset(spark, source))


def weight_of_evidence(spark: SparkSession, source: str) -> DataFrame:
    """Compute each numeric feature's information value and weight of evidence by decile."""
    return deciles.weight_of_evidence(corrected_training_dataset(spark, source))


def feature_stability_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Compute the population stability index per numeric feature and origination year."""
    training = corrected_training_dataset(spark, source)
    return deciles.feature_stability_by_year(
        training, Bank.from_raw(spark, source).loan
    )


def feature_profile_by_label(spark: SparkSession, source: str) -> DataFrame:
    """Compute summary statistics for each numeric feature, split by good and bad loans."""
    return profiles.feature_profile_by_label(training_dataset(spark, source))


def feature_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise correlations among the numeric features and the default label."""
    return profiles.feature_correlations(training_dataset(spark, source))


def approx_balance_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of ledger balances per district and year."""
    bank = Bank.from_raw(spark, source)
    return sketches.approx_balance_quantiles(bank.trans, bank.account)


def approx_active_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct active account and counterparty counts per month, per year and overall."""
    return sketches.approx_active_accounts(Bank.from_raw(spark, source).trans)


def frequent_counterparties(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Return the external accounts that send or receive a large share of the bank's transfers."""
    return sketches.frequent_counterparties(
        Bank.from_raw(spark, source).trans, min_share
    )
