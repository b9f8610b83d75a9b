"""Pearson correlations for all column pairs, using pairwise-complete observations.

Each task accumulates its rows into a few square matrices of centred moments, using one matrix
product per missing-value pattern in a batch, and emits one row per column pair. Moments are merged
following Chan, Golub and LeVeque (1979), which is numerically stable for large means.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PER_COLUMN_STATS = ("mean", "squares", "low", "high")
_MOMENTS_SCHEMA = (
    "first bigint, second bigint, rows bigint, products double, "
    + ", ".join(f"{name}_{side} double" for name in _PER_COLUMN_STATS for side in "ab")
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``rows`` and ``correlation`` for each pair of column indices ``first < second``.

    Null and NaN values are treated as missing. Pairs with no complete observations are omitted,
    and the correlation is null if either column is constant.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    moments = numeric_df.mapInArrow(
        partial(_accumulate_moments, len(columns)), _MOMENTS_SCHEMA
    )
    pair_window = Window.partitionBy("first", "second")
    count = F.col("rows")

    def delta_from_global_mean(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.sum(count * mean).over(pair_window) / F.sum(count).over(
            pair_window
        )

    def merge_moment(moment: str, left_delta: str, right_delta: str) -> Column:
        return F.sum(F.col(moment) + count * F.col(left_delta) * F.col(right_delta))

    norm_a, norm_b = (
        F.sqrt(merge_moment(f"squares_{side}", side, side)) for side in "ab"
    )
    pearson = F.try_divide(merge_moment("products", "a", "b"), norm_a * norm_b)
    # Floating-point error can give a constant column a nonzero variance, so compare min and max.
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    return (
        moments.withColumns({side: delta_from_global_mean(side) for side in "ab"})
        .groupBy("first", "second")
        .agg(
            F.sum(count).alias("rows"), F.when(both_vary, pearson).alias("correlation")
        )
    )


class _Moments:
    """Running moments. Cell ``i, j`` describes column ``i`` over rows with both columns present."""

    def __init__(self, width: int):
        self.rows = np.zeros((width, width), np.int64)
        self.mean, self.squares, self.products = np.zeros((3, width, width))
        self.low = np.full((width, width), np.inf)
        self.high = np.full((width, width), -np.inf)

    def add(self, values: np.ndarray) -> None:
        """Update the moments with rows that share the same missing-value pattern."""
        present_cols = np.flatnonzero(~np.isnan(values[0]))
        cells = np.ix_(present_cols, present_cols)
        values = values[:, present_cols]
        mean = values.mean(axis=0)
        centred = values - mean
        products = centred.T @ centred

        delta = mean[:, None] - self.mean[cells]
        batch_fraction = len(values) / (self.rows[cells] + len(values))
        weight = self.rows[cells] * batch_fraction
        self.squares[cells] += products.diagonal()[:, None] + weight * delta**2
        self.products[cells] += products + weight * delta * delta.T
        self.mean[cells] += batch_fraction * delta
        self.rows[cells] += len(values)
        self.low[cells] = np.minimum(self.low[cells], values.min(axis=0)[:, None])
        self.high[cells] = np.maximum(self.high[cells], values.max(axis=0)[:, None])

    def by_pair(self) -> pa.RecordBatch:
        """Return one row of moments per column pair with at least one complete observation."""
        first, second = np.nonzero(np.triu(self.rows, 1))
        pair_stats = {
            name: getattr(self, name)[first, second] for name in ("rows", "products")
        }
        column_stats = {
            f"{name}_{side}": getattr(self, name)[cells]
            for name in _PER_COLUMN_STATS
            for side, cells in (("a", (first, second)), ("b", (second, first)))
        }
        return pa.record_batch(
            {"first": first, "second": second, **pair_stats, **column_stats}
        )


def _accumulate_moments(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments = _Moments(width)
    for batch in filter(len, batches):
        values = np.column_stack(
            [array.to_numpy(zero_copy_only=False) for array in batch.columns]
        )
        missing_masks = np.packbits(np.isnan(values), axis=1)
        order = np.lexsort(missing_masks.T)
        boundaries = (
            np.flatnonzero(np.diff(missing_masks[order], axis=0).any(axis=1)) + 1
        )
        for group in np.split(values[order], boundaries):
            moments.add(group)
    yield moments.by_pair()
