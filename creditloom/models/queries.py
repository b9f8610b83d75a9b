"""Entry points that fit models on the raw tables at ``source``.

Those that accept a ``target`` write their models and tables to that warehouse.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from creditloom.cleaning.bank import Bank
from creditloom.features.training import corrected_training_dataset
from creditloom.models import default_risk, repayment, segments
from creditloom.models.scorecard import RISK_THRESHOLD, Scorecard
from creditloom.reports.queries import loan_arrears_by_month
from creditloom.storage.scratch import materialize
from creditloom.storage.warehouse import Warehouse


def default_model_holdout(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train and save a default risk model on 80% of the loans, then score all loans."""
    return default_risk.holdout_scores(
        _load_labelled_loans(spark, source), Warehouse(spark, target)
    )


def default_model_selection(spark: SparkSession, source: str) -> DataFrame:
    """Compare a linear and a tree model by five-fold cross-validation."""
    return default_risk.cross_validated_scores(_load_labelled_loans(spark, source))


def default_model_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Score each year's loans with a model trained only on prior years."""
    return default_risk.backtest_scores(_load_labelled_loans(spark, source))


def score_loan_offers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    day: str = "2002-01-01",
    duration: int = 24,
    payments: Decimal = Decimal(3000),
) -> DataFrame:
    """Compute and write the features and default risk of a loan offer for each account."""
    offer = default_risk.LoanOffer(date.fromisoformat(day), duration, payments)
    bank = Bank.from_raw(spark, source, corrected=True)
    return default_risk.offer_scores(bank, offer, Warehouse(spark, target))


def early_warning_dataset(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write ``early_warnings``: monthly borrower rows labelled by default within six months."""
    trans = Bank.from_raw(spark, source).trans
    early_warnings = repayment.early_warning_dataset(
        loan_arrears_by_month(spark, source), trans
    )
    return Warehouse(spark, target).replace("early_warnings", early_warnings)


def loan_loss_provisions(
    spark: SparkSession, source: str, target: str | None = None, month: str = "2001-12"
) -> DataFrame:
    """Write a month's exposures and provisions to the ``yyyymm`` partition of ``provisions``."""
    reporting_date = date.fromisoformat(f"{month}-01")
    warehouse = Warehouse(spark, target)
    arrears = materialize(loan_arrears_by_month(spark, source))
    provisions = repayment.loan_loss_provisions(
        arrears, Bank.from_raw(spark, source).loan, reporting_date
    )
    return warehouse.put_part(
        "provisions", reporting_date.year * 100 + reporting_date.month, provisions
    )


def score_running_loans(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train on finished loans and write the amount at risk for each running loan."""
    loans = _load_labelled_loans(spark, source)
    return default_risk.running_loan_scores(loans, Warehouse(spark, target))


def default_scorecard_weights(spark: SparkSession, source: str) -> DataFrame:
    """Return the change in the log-odds of default per standard deviation of each feature."""
    return Scorecard.fit(_load_all_loans(spark, source)).weights(spark)


def default_score_reasons(
    spark: SparkSession, source: str, risky_from: float = RISK_THRESHOLD
) -> DataFrame:
    """Return the three features that most increase the score of each high-risk loan."""
    loans = _load_all_loans(spark, source)
    return Scorecard.fit(loans).reasons(loans, risky_from)


def account_behaviour_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster accounts into five segments by balance, cash flow and activity."""
    features = segments.account_measures(Bank.from_raw(spark, source).trans)
    return segments.segment_accounts(materialize(features))


def _load_all_loans(spark: SparkSession, source: str) -> DataFrame:
    return materialize(
        corrected_training_dataset(Bank.from_raw(spark, source, corrected=True))
    )


def _load_labelled_loans(spark: SparkSession, source: str) -> DataFrame:
    bank = Bank.from_raw(spark, source, corrected=True)
    return materialize(
        default_risk.with_known_outcome(corrected_training_dataset(bank), bank.loan)
    )
