"""Medians and deciles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.frames import filter_not_null

SKETCH_ACCURACY = 100_000


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute the exact ``median`` of non-null values for a small, fixed number of groups.

    Spark's built-in median collects all of a group's values in one task. Here, approximate
    percentiles first bound the median. Clamping the values to those bounds preserves the median
    and leaves only about ``6 / accuracy`` of them to sort.
    """
    keys = list(keys)
    df = filter_not_null(df, value_col)
    margin = 3 / accuracy
    percentiles = F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    bounds = df.groupBy(keys).agg(
        percentiles[0].alias("_low"), percentiles[1].alias("_high")
    )
    value_counts = (
        df.join(F.broadcast(bounds), keys)
        .groupBy(*keys, F.least(F.greatest(value_col, "_low"), "_high").alias("_value"))
        .count()
    )
    group_window = Window.partitionBy(keys)
    ranked = value_counts.withColumns(
        {
            "_through": F.sum("count").over(group_window.orderBy("_value")),
            "_all": F.sum("count").over(group_window),
        }
    )
    cumulative = F.col("_through")
    total = F.col("_all")
    middle_values = ranked.filter(
        (cumulative * 2 >= total) & ((cumulative - F.col("count")) * 2 <= total)
    )
    return middle_values.groupBy(keys).agg(F.avg("_value").alias("median"))


def unpivot_features(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """Unpivot the features into rows of ``id_col``, ``feature`` and ``value``, cast to double."""
    numeric_df = df.select(id_col, *(F.col(name).cast("double") for name in features))
    return numeric_df.unpivot(id_col, None, "feature", "value")


def feature_deciles(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """Return :func:`unpivot_features` with each value's ``decile`` (1 to 10, or null for nulls).

    The nine cut points are approximate, and equal values share a decile. The input is read twice.
    """
    probabilities = F.lit([decile / 10 for decile in range(1, 10)])
    numeric_cols = (F.col(name).cast("double") for name in features)
    percentiles = F.array(
        *(F.percentile_approx(column, probabilities) for column in numeric_cols)
    )
    cut_points = df.select(
        F.map_from_arrays(F.lit(list(features)), percentiles)
    ).scalar()
    value = F.col("value")
    cuts_below = F.filter(F.col("_cuts")[F.col("feature")], lambda cut: cut < value)
    return (
        unpivot_features(df, id_col, features)
        .withColumn("_cuts", cut_points)
        .withColumn("decile", F.when(value.isNotNull(), F.size(cuts_below) + 1))
        .drop("_cuts")
    )
