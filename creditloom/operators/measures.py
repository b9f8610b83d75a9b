"""Mergeable aggregates for two-phase (partial and final) aggregation."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import ratio, wide_sum


class Measure(NamedTuple):
    """An aggregate expression and the function that merges its partial results."""

    aggregate: Column
    merge: Callable[[str], Column]


Measures = Mapping[str, Measure]


def count_measure(value: Column | str = "*") -> Measure:
    """Return a measure that counts all rows, or non-null values if a column is given."""
    return Measure(F.count(value), F.sum)


def count_where(condition: Column) -> Measure:
    """Return a measure that counts the rows matching ``condition``."""
    return Measure(F.count_if(condition), F.sum)


def total(value: Column | str) -> Measure:
    """Return a measure that sums the values."""
    return Measure(F.sum(value), F.sum)


def wide_sum_measure(value: Column) -> Measure:
    """Return a measure that sums integers exactly, even if the sum would overflow a bigint."""
    return Measure(wide_sum(value), F.sum)


def lowest(value: Column | str) -> Measure:
    """Return a measure for the minimum value."""
    return Measure(F.min(value), F.min)


def max_measure(value: Column | str) -> Measure:
    """Return a measure for the maximum value."""
    return Measure(F.max(value), F.max)


def mean_measures(name: str, value: Column) -> Measures:
    """Return the sum and count for :func:`finalize_mean`. Integer sums are exact up to 2 ** 53."""
    return {
        f"{name}_sum": total(value.cast("double")),
        f"{name}_count": count_measure(value),
    }


def finalize_mean(name: str) -> Column:
    """Return the unrounded mean from :func:`mean_measures` columns, or null if the count is 0."""
    return ratio(F.col(f"{name}_sum"), F.col(f"{name}_count"))


def measure_aggregates(measures: Measures) -> list[Column]:
    """Return aliased aggregate expressions that compute the measures from input rows."""
    return [measure.aggregate.alias(name) for name, measure in measures.items()]


def merge_aggregates(measures: Measures) -> list[Column]:
    """Return aliased aggregate expressions that merge the measures' partial results."""
    return [measure.merge(name).alias(name) for name, measure in measures.items()]
