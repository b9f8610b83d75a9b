"""End-to-end tests for model queries on data with nulls, duplicates and outliers."""

import numpy as np
import pytest

from creditloom.concurrency import run_concurrently
from creditloom.definitions import definition_sql
from creditloom.features.training import FEATURES
from creditloom.models import queries
from tests.comparison import run_sql
from tests.scoring import (
    pairwise_auc,
    log_loss,
    numeric_features,
    standardised_features,
)

MODEL_QUERIES = (
    queries.default_model_holdout,
    queries.default_model_selection,
    queries.score_running_loans,
    queries.default_scorecard_weights,
    queries.default_score_reasons,
    queries.default_model_backtest,
    queries.score_loan_offers,
)


@pytest.fixture(scope="module")
def results(spark, awkward):
    frames = run_concurrently(
        spark, lambda query: query(spark, awkward).toPandas(), MODEL_QUERIES
    )
    return dict(zip(MODEL_QUERIES, frames, strict=True))


@pytest.fixture(scope="module")
def loans(awkward):
    """Return the corrected training set from its SQL definition, with loan status as ``letter``."""
    sql = f"""
        SELECT training.*, upper(granted.status) AS letter, year(granted.date) AS loan_year
        FROM ({definition_sql("corrected_training_dataset")}) AS training
        JOIN ({definition_sql("distinct_loans")}) AS granted USING (loan_id)
    """
    return run_sql(sql, awkward).to_pandas().set_index("loan_id")


def assert_scores_each_loan_once(scores, loans, status_codes):
    assert sorted(scores.loan_id) == sorted(
        loans.index[loans.letter.isin(list(status_codes))]
    )
    assert scores.probability.between(0, 1).all()


def test_holdout_model_training_loss_does_not_exceed_default_rate_baseline(
    results, loans
):
    scores = results[queries.default_model_holdout]
    assert_scores_each_loan_once(scores, loans, "ABCD")
    assert len(scores) < len(loans)
    train = scores[~scores.held_out]
    assert log_loss(train.status, train.probability) <= log_loss(
        train.status, train.status.mean()
    )


def test_cross_validation_reports_exact_auc_for_both_models(results, loans):
    by_model = results[queries.default_model_selection].groupby("model")
    assert list(by_model.groups) == ["linear", "trees"]
    for _, scores in by_model:
        assert_scores_each_loan_once(scores, loans, "ABCD")
        np.testing.assert_allclose(scores.model_auc, pairwise_auc(scores))


def test_backtest_trains_on_prior_years_and_reports_exact_auc(results, loans):
    labelled_loans = loans[loans.letter.isin(list("ABCD"))]
    by_year = results[queries.default_model_backtest].groupby("loan_year")
    assert list(by_year.groups) == sorted(set(labelled_loans.loan_year))[1:]
    for year, scores in by_year:
        assert_scores_each_loan_once(scores, loans[loans.loan_year == year], "ABCD")
        assert set(scores.training_loans) == {(labelled_loans.loan_year < year).sum()}
        np.testing.assert_allclose(scores.year_auc, pairwise_auc(scores))


def test_offers_are_scored_with_scorecard_fitted_on_granted_loans(results, awkward):
    offers = results[queries.score_loan_offers].set_index("account_id")
    terms = results[queries.default_scorecard_weights].set_index("term")
    scaled = (numeric_features(offers) - terms.mean_value) / terms.stddev_value.replace(
        0, np.nan
    )
    log_odds = (scaled * terms.weight).sum(axis=1) + terms.weight["intercept"]
    np.testing.assert_allclose(
        offers.probability, np.exp(-np.logaddexp(0, -log_odds)), atol=1e-9
    )

    entries = run_sql(definition_sql("distinct_entries"), awkward).to_pandas(
        date_as_object=False
    )
    prior_balances = entries[entries.date < "2002-01-01"].groupby("account_id").balance
    assert offers.index.is_unique
    assert set(zip(offers.dur, offers.loanpmt)) == {(24, 3000)}
    np.testing.assert_array_equal(offers.maxbal, prior_balances.max()[offers.index])


def test_amount_at_risk_is_computed_only_for_running_loans(results, loans):
    scores = results[queries.score_running_loans]
    assert_scores_each_loan_once(scores, loans, "CD")
    np.testing.assert_allclose(
        scores.amount_at_risk, scores.probability * scores.amount
    )


def test_scorecard_standardisation_ignores_nulls(results, loans):
    terms = (
        results[queries.default_scorecard_weights].set_index("term").loc[list(FEATURES)]
    )
    features = numeric_features(loans)
    assert features.isna().any().any()
    np.testing.assert_allclose(terms.mean_value, features.mean())
    np.testing.assert_allclose(terms.stddev_value, features.std(ddof=0))


def test_reasons_are_consistent_with_scorecard_weights(results, loans):
    weights = results[queries.default_scorecard_weights].set_index("term").weight
    contributions = standardised_features(loans) * weights
    reasons = results[queries.default_score_reasons]
    expected = [
        contributions.at[row.loan_id, row.feature] for row in reasons.itertuples()
    ]
    assert min(expected) > 0
    np.testing.assert_allclose(reasons.log_odds, expected, rtol=1e-6)
