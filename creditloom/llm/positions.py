"""Scalable running totals that avoid a window over an entire group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.storage.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total column for each entry in ``amounts``, excluding the current row."""
    sectioned_df = df.repartitionByRange(*order_by).withColumn(
        "section", F.spark_partition_id()
    )
    return with_running_totals_by_section(
        materialize(sectioned_df), [], order_by, amounts
    )


def with_running_totals_by_section(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute :func:`with_running_totals` per group, ordered by ``section``, then ``order_by``.

    One window runs within each section and another over the section totals. ``df`` is read twice,
    so it should be materialized. The ``group_by`` columns must not contain nulls.
    """
    join_keys = [*group_by, "section"]
    section_totals = df.groupBy(*join_keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    section_offsets = section_totals.select(
        *join_keys,
        *(
            _sum_preceding(F.col(name), group_by, ["section"]).alias(name)
            for name in amounts
        )
    )
    running_totals = {
        name: F.col(name) + _sum_preceding(amount, join_keys, order_by)
        for name, amount in amounts.items()
    }
    return (
        df.join(section_offsets, join_keys).withColumns(running_totals).drop("section")
    )


def _sum_preceding(
    amount: Column, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(amount).over(window), F.lit(0))
