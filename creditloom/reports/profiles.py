"""Summary statistics of the training set's numeric columns, for feature selection."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.features.training import LABEL, NUMERIC_FEATURES
from creditloom.functions.numbers import zero_if_null
from creditloom.operators.correlation import pairwise_correlations
from creditloom.operators.frames import literal_frame
from creditloom.operators.quantiles import exact_median, unpivot_features

_NEGLIGIBLE_CORRELATION = 1e-9


def feature_profile_by_label(
    training: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute counts, range, mean, exact median and standard deviation per feature and label.

    The training set is scanned three times, so pass a materialized table.
    """
    unpivoted = unpivot_features(training, LABEL, features)
    group_cols = ["feature", LABEL]
    summary = unpivoted.groupBy(group_cols).agg(
        F.count("value").alias("value_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
    return summary.join(
        exact_median(unpivoted, group_cols, "value"), group_cols, "left"
    ).select(
        *summary.columns[:-1], F.col("median").alias("median_value"), "stddev_value"
    )


def feature_correlations(
    training: DataFrame, columns: Sequence[str] = (LABEL, *NUMERIC_FEATURES)
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null."""
    pairs = literal_frame(
        training.sparkSession,
        [(*left, *right) for left, right in combinations(enumerate(columns), 2)],
        "first bigint, column_a string, second bigint, column_b string",
    )
    correlation = F.col("correlation")
    is_negligible = F.abs(correlation) <= _NEGLIGIBLE_CORRELATION
    return pairs.join(
        pairwise_correlations(training, columns), ["first", "second"], "left"
    ).select(
        "column_a",
        "column_b",
        zero_if_null("rows").alias("pair_count"),
        F.when(is_negligible, 0.0).otherwise(correlation).alias("correlation"),
    )
