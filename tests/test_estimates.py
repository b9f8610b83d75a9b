"""Test that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from creditloom.cleaning.bank import Bank
from creditloom.definitions import definition_sql
from creditloom.features.training import NUMERIC_FEATURES
from creditloom.reports import deciles, queries
from creditloom.reports.sketches import PERCENTILES
from tests.comparison import run_sql
from tests.helpers import row_counts


@pytest.fixture(scope="module", params=["large_sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def entries(source):
    """Return cleaned transactions, with district -1 if null and null for unmatched accounts."""
    sql = f"""
        SELECT
            *,
            strftime(date, '%Y-%m') AS month,
            strftime(date, '%Y') AS year,
            account || '/' || bank AS party
        FROM ({definition_sql("clean_trans")})
        LEFT JOIN (SELECT DISTINCT account_id, ifnull(district_id, -1) AS district FROM raw_account)
            USING (account_id)
    """
    return run_sql(sql, source).to_pandas()


@pytest.fixture(scope="module")
def training(spark, source):
    return spark.createDataFrame(
        run_sql(definition_sql("corrected_training_dataset"), source)
    )


def assert_approx_quantile(estimate, values, quantile):
    assert estimate in values
    assert np.mean(values < estimate) <= quantile + 0.01
    assert np.mean(values <= estimate) >= quantile - 0.01


def test_balance_quantile_rank_error_is_within_one_percent(spark, source, entries):
    groups = entries.dropna(subset="balance").groupby(["district", "year"])["balance"]
    result = (
        queries.approx_balance_quantiles(spark, source)
        .fillna({"district_id": -1})
        .collect()
    )
    assert len(result) == len(groups.size())
    for row in result:
        balances = groups.get_group((row.district_id, str(row.year))).to_numpy()
        assert row.entries == len(balances)
        for percentile in PERCENTILES:
            assert_approx_quantile(row[f"p{percentile:02}"], balances, percentile / 100)


def test_distinct_counts_are_within_five_percent(spark, source, entries):
    dated = entries.dropna(subset="date")
    periods = dict([*dated.groupby("month"), *dated.groupby("year"), ("all", dated)])
    result = queries.approx_active_accounts(spark, source).collect()
    assert sorted(row.period for row in result) == sorted(periods)
    for period, count, *estimates in result:
        exact = periods[period][["account_id", "party"]].nunique().tolist()
        assert count == len(periods[period])
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_frequent_counterparties_have_no_false_negatives_or_positives(
    spark, source, entries
):
    result = queries.frequent_counterparties(spark, source).toPandas()
    for operation in ("transferin", "transferout"):
        exact = entries.party[entries.operation == operation].value_counts()
        actual = result[result.operation == operation]
        estimates = actual.set_index(actual.account + "/" + actual.bank).transfers
        total = exact.sum()
        assert set(actual.operation_total) == {total}
        assert set(exact.index[exact >= 0.005 * total]) <= set(estimates.index)
        assert exact[estimates.index].min() >= 0.004 * total
        assert (exact[estimates.index] - estimates).abs().max() <= 0.001 * total


def test_deciles_have_approximate_boundaries_and_exact_counts(training):
    loans = training.toPandas()
    result = deciles.default_rate_by_decile(training).toPandas()
    for feature in deciles.AFFORDABILITY_FEATURES:
        values, labels = loans[[feature, "status"]].dropna().T.to_numpy(float)
        bins = result[result.feature == feature]
        assert bins.loans.sum() == len(values)
        for row in bins.itertuples():
            bin_labels = labels[(values >= row.low_value) & (values <= row.high_value)]
            assert (row.loans, row.bad_loans) == (len(bin_labels), bin_labels.sum())
            assert row.default_rate == pytest.approx(bin_labels.mean())
            assert_approx_quantile(row.high_value, values, row.decile / 10)


def compute_exact_deciles(values):
    """Return the decile of each value, or 0 for missing values."""
    values = values.astype(float)
    boundaries = np.nanquantile(values, np.arange(1, 10) / 10, method="inverted_cdf")
    return np.where(values.isna(), 0, np.searchsorted(boundaries, values) + 1)


def test_information_values_match_exact_decile_binning(training):
    loans = training.toPandas()
    result = deciles.weight_of_evidence(training).toPandas()
    assert set(result.feature) == set(NUMERIC_FEATURES)
    for feature, bins in (
        result.fillna({"decile": 0}).sort_values("decile").groupby("feature")
    ):
        counts = pd.crosstab(compute_exact_deciles(loans[feature]), loans.status) + 0.5
        good, bad = (counts / counts.sum()).T.to_numpy()
        np.testing.assert_allclose(bins.woe, np.log(good / bad), atol=1e-12)
        np.testing.assert_allclose(
            bins.information_value, (good - bad) @ np.log(good / bad)
        )


def test_stability_indexes_match_exact_decile_binning(spark, source, training):
    loan = Bank.from_raw(spark, source).loan
    loans = training.join(
        loan.selectExpr("loan_id", "year(date) AS year").distinct(), "loan_id"
    )
    loans = loans.toPandas()
    result = deciles.feature_stability_by_year(training, loan).toPandas()
    assert set(result.feature) == set(NUMERIC_FEATURES)
    for feature, yearly_psi in result.sort_values("loan_year").groupby("feature"):
        counts = pd.crosstab(
            loans.year, compute_exact_deciles(loans[feature])
        ).to_numpy()
        yearly_dist = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 5.5)
        overall_dist = (counts.sum(axis=0) + 0.5) / (counts.sum() + 5.5)
        expected = (
            (yearly_dist - overall_dist) * np.log(yearly_dist / overall_dist)
        ).sum(axis=1)
        np.testing.assert_allclose(yearly_psi.stability_index, expected)


def test_preview_returns_five_source_orders(spark, source):
    preview = row_counts(queries.preview_orders(spark, source))
    assert preview.total() == 5
    assert preview <= row_counts(Bank.from_raw(spark, source).order)
