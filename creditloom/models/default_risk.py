"""Train, validate and apply loan default models on the corrected training set.

These jobs scan the loans many times, so pass a materialized DataFrame.
"""

import logging
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product
from typing import NamedTuple, get_args

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.bank import Bank
from creditloom.concurrency import run_concurrently
from creditloom.features.training import LABEL, corrected_training_dataset
from creditloom.functions.banking import FINISHED_STATUSES, KNOWN_STATUSES, has_status
from creditloom.models.classifier import (
    ModelKind,
    area_under_roc,
    fit_classifier,
    score,
)
from creditloom.models.scorecard import Scorecard
from creditloom.operators.frames import (
    literal_frame,
    with_optimizer_barrier,
    union_by_name,
)
from creditloom.schemas import MONEY
from creditloom.storage.scratch import materialize
from creditloom.storage.warehouse import Warehouse

NUM_FOLDS = 5

_log = logging.getLogger(__name__)


class LoanOffer(NamedTuple):
    """The terms of a loan that has not been granted yet."""

    day: date
    duration: int
    payments: Decimal


def with_known_outcome(training_df: DataFrame, loan: DataFrame) -> DataFrame:
    """Keep training rows with a valid loan status and add ``amount, loan_year, finished``.

    The training set labels an unknown status as a default, which a model should not learn from.
    """
    outcomes = loan.filter(has_status(KNOWN_STATUSES)).select(
        "loan_id",
        "amount",
        F.year("date").alias("loan_year"),
        has_status(FINISHED_STATUSES).alias("finished"),
    )
    return training_df.join(outcomes.distinct(), "loan_id")


def holdout_scores(loans: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train on 80% of the loans and score all of them, flagging the other 20% as ``held_out``.

    The model is saved under ``models/holdout``. Its ROC AUC on the holdout set is logged and
    written with the model path to the ``holdout_metrics`` table.
    """
    loans = loans.withColumn("held_out", _fold_id() == 0)
    model = fit_classifier(loans.filter(~F.col("held_out")))
    path = _save_model(model, warehouse, "holdout")
    scores = score(model, loans).select("loan_id", LABEL, "held_out", "probability")

    auc = area_under_roc(scores.filter("held_out"))
    _log.info("Area under the ROC curve on the held-out loans: %s", auc)
    metrics = literal_frame(warehouse.spark, [(path, auc)], "model string, auc double")
    warehouse.replace("holdout_metrics", metrics)
    return scores


def cross_validated_scores(loans: DataFrame) -> DataFrame:
    """Compute out-of-fold scores with a linear and a tree model, and flag the better model.

    ``chosen`` marks the model with the higher ``model_auc``; ties go to the linear model.
    """
    spark = loans.sparkSession
    kinds = get_args(ModelKind)
    loans = loans.withColumn("fold", _fold_id())

    def score_fold(task: tuple[ModelKind, int]) -> DataFrame:
        kind, fold = task
        is_held_out = F.col("fold") == fold
        scored = score(
            fit_classifier(loans.filter(~is_held_out), kind), loans.filter(is_held_out)
        )
        return scored.select(
            F.lit(kind).alias("model"), "loan_id", "fold", LABEL, "probability"
        )

    scores = materialize(
        union_by_name(
            run_concurrently(spark, score_fold, product(kinds, range(NUM_FOLDS)))
        )
    )
    model = F.col("model")
    linear_auc, trees_auc = run_concurrently(
        spark, area_under_roc, [scores.filter(model == k) for k in kinds]
    )
    best_kind = (
        "trees"
        if linear_auc is not None and round(trees_auc - linear_auc, 12) > 0
        else "linear"
    )
    auc = F.when(model == "linear", linear_auc).otherwise(trees_auc).cast("double")
    return scores.withColumns({"model_auc": auc, "chosen": model == best_kind})


def running_loan_scores(loans: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train on finished loans, then score the default risk of running loans.

    The model is saved under ``models/finished_loans`` and reloaded for scoring, as it would be in
    a later run. The scores overwrite the ``running_loan_scores`` table.
    """
    path = _save_model(
        fit_classifier(loans.filter("finished")), warehouse, "finished_loans"
    )
    scores = score(PipelineModel.load(path), loans.filter(~F.col("finished"))).select(
        "loan_id",
        "amount",
        "probability",
        (F.col("probability") * F.col("amount")).alias("amount_at_risk"),
    )
    return warehouse.replace("running_loan_scores", scores)


def backtest_scores(loans: DataFrame) -> DataFrame:
    """Score each year's loans with a model trained on prior years, and add the yearly ROC AUC."""
    spark = loans.sparkSession
    loan_year = F.col("loan_year")
    # Safe to collect: the calendar spans only 100 years.
    counts_by_year = dict(loans.groupBy(loan_year).count().collect())

    def score_year(year: int) -> DataFrame:
        model = fit_classifier(loans.filter(loan_year < year))
        scored = score(model, loans.filter(loan_year == year))
        training_count = sum(count for y, count in counts_by_year.items() if y < year)
        return scored.select(
            *("loan_id", "loan_year", LABEL),
            F.lit(training_count).cast("bigint").alias("training_loans"),
            "probability",
            F.lit(area_under_roc(scored)).cast("double").alias("year_auc"),
        )

    return union_by_name(
        run_concurrently(spark, score_year, sorted(counts_by_year)[1:])
        or [score_year(0)]
    )


def offer_scores(bank: Bank, offer: LoanOffer, warehouse: Warehouse) -> DataFrame:
    """Compute the features and default risk of a loan offer for each account.

    A scorecard fitted on actual loans is saved under ``models/offers`` and reloaded for scoring.
    The result overwrites the ``offer_scores`` table. Pass a bank cleaned with ``corrected=True``.
    """
    spark = warehouse.spark
    path = _new_model_path(warehouse, "offers")
    Scorecard.fit(materialize(corrected_training_dataset(bank))).save(spark, path)
    offers = bank.account.select(
        F.col("account_id").alias("loan_id"),
        "account_id",
        F.lit(offer.day).alias("date"),
        F.lit(offer.duration).alias("duration"),
        F.lit(offer.payments).cast(MONEY).alias("payments"),
        F.lit(None).cast("string").alias("status"),
    )
    features = corrected_training_dataset(bank, offers).drop(LABEL)
    scores = with_optimizer_barrier(features).withColumn(
        "probability", Scorecard.load(spark, path).probability()
    )
    return warehouse.replace(
        "offer_scores", scores.withColumnRenamed("loan_id", "account_id")
    )


def _new_model_path(warehouse: Warehouse, name: str) -> str:
    """Return a timestamped model path, preserving old versions so past scores stay traceable."""
    return warehouse.path(f"models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")


def _save_model(model: PipelineModel, warehouse: Warehouse, name: str) -> str:
    path = _new_model_path(warehouse, name)
    model.save(path)
    _log.info("Saved the model as %s", path)
    return path


def _fold_id() -> Column:
    return F.pmod("loan_id", F.lit(NUM_FOLDS)).cast("int")
