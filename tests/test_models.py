"""Test models on held-out loans and against NumPy reference implementations."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from creditloom import Bank
from creditloom.definitions import definition_sql
from creditloom.features.training import corrected_training_dataset
from creditloom.models import default_risk, queries, segments
from creditloom.models.classifier import fit_classifier, score
from creditloom.models.scorecard import RIDGE_PENALTY, RISK_THRESHOLD, Scorecard
from creditloom.operators.frames import update_where
from creditloom.storage.scratch import materialize
from tests.comparison import run_sql
from tests.scoring import pairwise_auc, log_loss, standardised_features


@pytest.fixture(scope="module")
def loans(spark, large_sample):
    bank = Bank.from_raw(spark, large_sample, corrected=True)
    return materialize(
        default_risk.with_known_outcome(corrected_training_dataset(bank), bank.loan)
    )


@pytest.fixture(scope="module")
def scorecard(loans):
    return Scorecard.fit(loans)


def test_holdout_model_meets_auc_threshold_and_is_saved(loans, warehouse):
    scores = default_risk.holdout_scores(loans, warehouse).toPandas()
    holdout = scores[scores.held_out]
    train = scores[~scores.held_out]
    assert (scores.held_out == (scores.loan_id % 5 == 0)).all()
    assert pairwise_auc(holdout) >= 0.75
    assert log_loss(train.status, train.probability) < log_loss(
        train.status, train.status.mean()
    )
    metrics = warehouse.read("holdout_metrics").first()
    assert metrics.auc == pytest.approx(pairwise_auc(holdout))
    reloaded_scores = score(PipelineModel.load(metrics.model), loans).toPandas()
    assert reloaded_scores.probability.tolist() == scores.probability.tolist()


def test_holdout_loans_do_not_leak_into_training(loans, warehouse):
    is_holdout = F.col("loan_id") % 5 == 0
    perturbed_df = update_where(loans, "status", F.lit(1), is_holdout)
    perturbed_df = update_where(perturbed_df, "avg_trin", F.lit(1e12), is_holdout)
    before, after = (
        default_risk.holdout_scores(df, warehouse).where(~is_holdout).toPandas()
        for df in (loans, perturbed_df)
    )
    np.testing.assert_allclose(before.probability, after.probability, rtol=1e-9)


def test_cross_validation_selects_model_with_highest_auc(loans):
    scores = default_risk.cross_validated_scores(loans).toPandas()
    auc_by_model = {
        model: pairwise_auc(rows) for model, rows in scores.groupby("model")
    }
    assert scores.groupby("model").loan_id.nunique().tolist() == [loans.count()] * 2
    assert (scores.fold == scores.loan_id % 5).all()
    np.testing.assert_allclose(
        scores.model_auc, scores.model.map(auc_by_model), rtol=1e-9
    )
    assert set(scores.model[scores.chosen]) == {max(auc_by_model, key=auc_by_model.get)}
    assert min(auc_by_model.values()) >= 0.75


def test_model_trained_on_finished_loans_ranks_running_loans(loans, warehouse):
    scores = default_risk.running_loan_scores(loans, warehouse)
    running_df = loans.where("NOT finished").select("loan_id", "status")
    scores = scores.join(running_df, "loan_id", "full").toPandas()
    assert scores.probability.between(0, 1).all() and scores.status.notna().all()
    assert pairwise_auc(scores) >= 0.7
    np.testing.assert_allclose(
        scores.amount_at_risk, scores.probability * scores.amount
    )


@pytest.mark.parametrize(
    ("seen", "expected"), [("status = 0", 0), ("status = 1", 1), ("false", 0.5)]
)
def test_single_class_or_empty_training_set_yields_constant_probability(
    loans, seen, expected
):
    scores = score(fit_classifier(loans.where(seen)), loans)
    assert scores.select("probability").distinct().collect() == [(expected,)]


@pytest.mark.parametrize("kind", ["linear", "trees"])
def test_classifier_handles_all_null_training_feature(loans, kind):
    train_df = loans.where("loan_id % 20 = 0").withColumn(
        "gds", F.lit(None).cast("double")
    )
    assert (
        score(fit_classifier(train_df, kind), loans)
        .toPandas()
        .probability.between(0, 1)
        .all()
    )


@pytest.mark.parametrize("one_loan_in", [1, 100])
def test_scorecard_converges_to_same_minimum_as_newtons_method(
    spark, loans, one_loan_in
):
    train_df = loans.where(F.col("loan_id") % one_loan_in == 0)
    scorecard = Scorecard.fit(train_df)
    train_pdf = train_df.toPandas()
    features = standardised_features(train_pdf).assign(intercept=1.0)
    x = features.to_numpy()
    y = train_pdf.status.to_numpy()
    penalty = RIDGE_PENALTY * (features.columns != "intercept")

    def objective(weights):
        return log_loss(y, 1 / (1 + np.exp(-x @ weights))) + penalty @ weights**2 / 2

    newton_weights = np.zeros(len(penalty))
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-x @ newton_weights))
        gradient = x.T @ (probabilities - y) / len(y) + penalty * newton_weights
        hessian = (x.T * probabilities * (1 - probabilities)) @ x / len(y) + np.diag(
            penalty
        )
        newton_weights -= np.linalg.solve(hessian, gradient)
    fitted_weights = (
        scorecard.weights(spark).toPandas().set_index("term").weight[features.columns]
    )
    assert objective(fitted_weights.to_numpy()) - objective(newton_weights) < 1e-6


def test_single_class_scorecard_has_no_weights_or_reasons(spark, loans):
    good_loans_df = loans.where("status = 0").withColumn("gds", F.lit(0.1))
    scorecard = Scorecard.fit(good_loans_df)
    terms = scorecard.weights(spark).toPandas().set_index("term")
    assert len(terms) == 28 and terms.weight.isna().all()
    assert terms.stddev_value["gds"] == 0
    assert scorecard.reasons(good_loans_df).isEmpty()


def test_reasons_are_top_feature_contributions_for_high_risk_loans(loans, scorecard):
    weights = [term.weight for term in scorecard.terms]
    contributions = (
        standardised_features(loans.toPandas().set_index("loan_id")) * weights
    )
    probabilities = 1 / (1 + np.exp(-scorecard.intercept - contributions.sum(axis=1)))
    reasons = scorecard.reasons(loans).toPandas().sort_values("place")
    assert set(reasons.loan_id) == set(
        contributions.index[probabilities >= RISK_THRESHOLD]
    )
    assert (reasons.probability_increase > 0).all()
    for loan_id, actual in reasons.groupby("loan_id"):
        assert (
            actual.feature.tolist()
            == contributions.loc[loan_id].nlargest(3).index.tolist()
        )
        np.testing.assert_allclose(actual.probability, probabilities[loan_id])


@pytest.mark.parametrize("sample", ["large_sample", "small_sample", "awkward"])
def test_segments_are_compact_clusters_of_expected_features(spark, request, sample):
    source = request.getfixturevalue(sample)
    sql = f"""
        SELECT
            coalesce(avg(balance), 0),
            coalesce(avg(amount) FILTER (type = 'deposit'), 0),
            coalesce(avg(amount) FILTER (type <> 'deposit'), 0),
            count(*) / count(DISTINCT date_trunc('month', date))
        FROM ({definition_sql("stream_ledger_ingest")})
        GROUP BY account_id
        ORDER BY account_id
    """
    features = run_sql(sql, source).to_pandas().to_numpy()
    result = (
        queries.account_behaviour_segments(spark, source)
        .orderBy("account_id")
        .toPandas()
    )
    np.testing.assert_allclose(result.drop(columns=["account_id", "segment"]), features)

    log_features = np.sign(features) * np.log1p(np.abs(features))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == result.segment) >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.6 * (points**2).sum()


@pytest.mark.parametrize("accounts", [0, 1, 3])
def test_accounts_with_identical_features_share_a_segment(spark, accounts):
    df = spark.range(accounts).toDF("account_id").withColumn("avg_balance", F.lit(-2.5))
    assert [row.segment for row in segments.segment_accounts(df).collect()] == [
        0
    ] * accounts
