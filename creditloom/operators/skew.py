"""Skew-resistant equi-joins that return the same rows as ``left.join(right, on, how)``.

:func:`adaptive_skew_join` is lazy and relies on adaptive query execution (AQE) to split skewed
partitions. :func:`salted_join` samples the keys first. Use it for the ledger, where AQE would
replicate a whole partition of the other side to thousands of tasks, and for the nullable side of
an outer join, which AQE cannot split. :func:`many_to_many_join` handles keys duplicated on both
sides, where a small part of the input can produce most of the output.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.frames import filter_not_null, union_by_name
from creditloom.storage.scratch import materialize
from creditloom.storage.sizes import (
    fits_broadcast,
    shuffle_partitions,
    exceeds_skew_threshold,
)

_SAMPLE_FRACTION = 0.01
_SLICES_PER_TASK = 4


def adaptive_skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
) -> DataFrame:
    """Join in a way that lets AQE split skewed partitions.

    Spark will not split a join that shares its partitioning with an adjacent aggregate, window or
    join. A second join key, derived from the first, forces a separate shuffle.
    """
    keys = _as_list(on)
    if not (
        exceeds_skew_threshold(left)
        or (how == "inner" and exceeds_skew_threshold(right))
    ):
        return left.join(right, keys, how)
    # Cast to string so equal keys hash the same even if one side is int and the other bigint.
    derived_key = F.hash(F.col(keys[0]).cast("string")).alias("_spread")
    left = left.select("*", derived_key)
    right = right.select("*", derived_key)
    return left.join(right, [*keys, "_spread"], how).drop("_spread")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    skewed: Literal["left", "both"] = "left",
    left_keys: DataFrame | None = None,
) -> DataFrame:
    """Join with salting to distribute each hot key on the ``skewed`` side across several tasks.

    Only that key's rows on the other side are replicated. A key that is hot on both sides is split
    on the side with more rows. A broadcastable right side needs no salt. Pass ``left_keys`` to
    sample it instead of the left side if it has about the same keys and is cheaper to compute.
    """
    keys = _as_list(on)
    sides = {
        "left": left if left_keys is None else left_keys,
        "right": filter_not_null(right, *keys),
    }
    skew_candidates = [
        side
        for side in sides
        if skewed in (side, "both") and exceeds_skew_threshold(sides[side])
    ]
    if not skew_candidates:
        return left.join(right, keys, how)
    if fits_broadcast(right):
        # Without the hint, AQE may replace the broadcast with a shuffle on the unsalted key that
        # later aggregates reuse, leaving a single task to join and aggregate a hot key.
        return left.join(F.broadcast(right), keys, how)

    estimates = union_by_name(
        estimate_hot_keys(sides[side], keys).withColumn(
            "_split_left", F.lit(side == "left")
        )
        for side in skew_candidates
    )
    max_estimate = F.max(F.struct("_sampled", "_slices", "_split_left")).alias(
        "heavier"
    )
    by_key = estimates.groupBy("_heavy_key").agg(max_estimate)
    # Materialize so that both sides, and every task retry, see the same estimate.
    hot_keys = materialize(by_key.select("_heavy_key", "heavier.*"))
    return _join_salted(*_salt_both(left, sides["right"], hot_keys, keys), keys, how)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Run a many-to-many join, salting each key in proportion to its share of the output.

    Both sides are materialized and counted exactly. The partition count is fixed, because AQE
    would coalesce partitions with little input regardless of how many rows they produce.
    """
    keys = _as_list(on)
    if not (exceeds_skew_threshold(left) or exceeds_skew_threshold(right)):
        return left.join(right, keys, how)
    sides = materialize(left), materialize(filter_not_null(right, *keys))
    tagged_keys = union_by_name(
        [sides[0].select(*keys, F.lit(1).alias("_left")), sides[1].select(*keys)]
    )
    left_count = F.count("_left").cast("double")
    total = F.count("*")
    key_costs = tagged_keys.groupBy(*keys).agg(
        (left_count * (total - left_count) + total).alias("count"),
        (2 * left_count >= total).alias("_split_left"),
    )
    num_partitions = shuffle_partitions(left.sparkSession)
    repartitioned = (
        salted.repartition(num_partitions, *keys, "_salt").hint("merge")
        for salted in _salt_both(
            *sides, materialize(_hot_key_slices(key_costs, keys)), keys
        )
    )
    return _join_salted(*repartitioned, keys, how)


def bounded_join(
    left: DataFrame, right: DataFrame, on: str, bound: DataFrame
) -> DataFrame:
    """Inner join to an aggregate of large tables that has no more rows than ``bound``.

    Broadcasts the aggregate if ``bound`` is small enough, or else uses :func:`adaptive_skew_join`.
    """
    if fits_broadcast(bound):
        return left.join(F.broadcast(right), on)
    return adaptive_skew_join(left, right, on)


def estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate which keys exceed a quarter of a partition, and how many ``_slices`` each needs.

    Key shares sum to one, so there are fewer than four hot keys per shuffle partition regardless
    of input size, and the result is safe to broadcast. The estimate only affects partitioning,
    never which rows are processed.
    """
    counts = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    return _hot_key_slices(counts, keys)


def mark_hot_keys(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_slices`` from :func:`estimate_hot_keys` to each row; null if its key is not hot."""
    marked = df.join(
        F.broadcast(hot_keys), F.struct(*keys) == F.col("_heavy_key"), "left"
    )
    return marked.drop("_heavy_key", "_sampled")


def _hot_key_slices(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    total_slices = _SLICES_PER_TASK * shuffle_partitions(counts.sparkSession)
    share = F.col("count") / counts.select(F.sum("count")).scalar()
    key_slices = counts.select(
        F.struct(*keys).alias("_heavy_key"),
        F.col("count").alias("_sampled"),
        F.ceil(share * total_slices).alias("_slices"),
        *counts.drop(*keys, "count").columns,
    )
    return key_slices.filter(F.col("_slices") > 1)


def _salt_both(
    left: DataFrame, right: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    split_left = F.col("_split_left")
    return _salt(left, hot_keys, keys, split_left), _salt(
        right, hot_keys, keys, ~split_left
    )


def _join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right = right.drop("_split_left").withColumn("_matched", F.lit(True))
    joined = left.join(right, [*keys, "_salt"], how)
    if how == "left":
        # Drop unmatched replicas: a key split on the right has matches, but maybe not in every slice.
        joined = joined.filter(F.coalesce("_matched", "_split_left", F.lit(True)))
    return joined.drop("_salt", "_split_left", "_matched")


def _salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], is_split_side: Column
) -> DataFrame:
    """Assign each hot-key row one salt if ``is_split_side``, or else replicate it for every salt."""
    num_slices = F.col("_slices")
    # Unlike a random salt, this hash is deterministic across task retries.
    # The partition id distinguishes duplicate rows.
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), num_slices)
    salts = (
        F.when(num_slices.isNull(), F.array(F.lit(0)))
        .when(is_split_side, F.array(row_salt))
        .otherwise(F.sequence(F.lit(0), num_slices - 1))
    )
    salted = mark_hot_keys(df, hot_keys, keys).withColumn("_salt", salts)
    return salted.withColumn("_salt", F.explode("_salt")).drop("_slices")


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
