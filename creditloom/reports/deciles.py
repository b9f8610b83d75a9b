"""Decile analysis of features: default rates, weight of evidence and stability across years.

Bin boundaries come from a quantile sketch; the counts within each bin are exact. The training set
is scanned twice, so pass a materialized table. Log ratios use additive smoothing (0.5 per count)
to avoid zero counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.features.training import LABEL, NUMERIC_FEATURES
from creditloom.functions.numbers import zero_if_null
from creditloom.operators.frames import filter_not_null
from creditloom.operators.quantiles import feature_deciles
from creditloom.reports.portfolio import default_counts

AFFORDABILITY_FEATURES = ("avgbal", "minbal", "dcovratio", "loanpmt")

# Bins 1-10 are the deciles; bin 0 holds nulls.
_BINS = range(11)


def default_rate_by_decile(
    training: DataFrame, features: Sequence[str] = AFFORDABILITY_FEATURES
) -> DataFrame:
    """Compute the default rate per feature and decile, excluding null values."""
    return filter_not_null(_defaults_by_decile(training, features), "decile")


def weight_of_evidence(
    training: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the weight of evidence per feature and decile, with a separate bin for nulls.

    ``woe`` is the log ratio of the bin's share of good loans to its share of bad loans.
    ``information_value`` measures the feature's overall predictive power: by convention, below
    0.02 is not predictive and above 0.3 is strong.
    """
    feature_window = Window.partitionBy("feature")
    good = F.col("loans") - F.col("bad_loans") + 0.5
    bad = F.col("bad_loans") + 0.5
    good_share, bad_share = (
        count / F.sum(count).over(feature_window) for count in (good, bad)
    )
    woe_by_bin = _defaults_by_decile(training, features).withColumns(
        {"woe": F.log(good_share / bad_share), "gap": good_share - bad_share}
    )
    information_value = F.sum(F.col("gap") * F.col("woe")).over(feature_window)
    return woe_by_bin.withColumn("information_value", information_value).drop("gap")


def feature_stability_by_year(
    training: DataFrame, loan: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Measure each feature's drift per origination year against its overall distribution.

    ``stability_index`` is the population stability index (PSI) over the feature's deciles and its
    null bin; by convention, a value above 0.25 indicates that a model needs retraining. The
    training set must have a ``loan_id`` column.
    """
    loan_years = (
        filter_not_null(loan, "date")
        .select("loan_id", F.year("date").alias("loan_year"))
        .distinct()
    )
    bin_counts = [
        F.count_if(zero_if_null("decile") == bin_id).alias(f"bin_{bin_id}")
        for bin_id in _BINS
    ]
    yearly_counts = (
        feature_deciles(training.join(loan_years, "loan_id"), "loan_year", features)
        .groupBy("feature", "loan_year")
        .agg(F.count("*").alias("loans"), *bin_counts)
    )
    feature_window = Window.partitionBy("feature")
    total_loans = F.sum("loans").over(feature_window)

    def psi_term(bin_count: Column) -> Column:
        bin_total = F.sum(bin_count).over(feature_window)
        actual = _smoothed_share(bin_count, F.col("loans"))
        expected = _smoothed_share(bin_total, total_loans)
        return zero_if_null(
            F.when(bin_total > 0, (actual - expected) * F.log(actual / expected))
        )

    psi = sum(psi_term(F.col(f"bin_{bin_id}")) for bin_id in _BINS)
    return yearly_counts.select(
        "feature", "loan_year", "loans", psi.alias("stability_index")
    )


def _defaults_by_decile(training: DataFrame, features: Sequence[str]) -> DataFrame:
    return (
        feature_deciles(training, LABEL, features)
        .groupBy("feature", "decile")
        .agg(
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
            *default_counts(F.col(LABEL) == 1),
        )
    )


def _smoothed_share(bin_count: Column, loan_count: Column) -> Column:
    return (bin_count + 0.5) / (loan_count + 0.5 * len(_BINS))
