"""Deduplication of large tables in which most rows are unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import zero_if_null
from creditloom.operators.skew import estimate_hot_keys, mark_hot_keys
from creditloom.storage.keyed import matches_bloom_filter, build_bloom_filter
from creditloom.storage.scratch import materialize
from creditloom.storage.sizes import estimate_task_count

_ID_BUCKET_BITS = 10
# One bigint packs counters for 2 ** _COUNTER_INDEX_BITS adjacent ids, _COUNTER_WIDTH_BITS each.
_COUNTER_INDEX_BITS = 4
_COUNTER_WIDTH_BITS = 3


def deduplicate_with_minimal_shuffle(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``df.distinct()``, shuffling only the candidate duplicates.

    A row with a unique integer ``key`` has no duplicate, so it can pass through unbuffered. A scan
    of the key column finds the repeated ids, and only rows that match a broadcast Bloom filter of
    those ids are materialized and compared.
    """
    if estimate_task_count(df) == 1:
        return df.distinct()
    keyed_df = df.withColumn("_id", zero_if_null(key).cast("bigint"))
    bloom = F.broadcast(
        materialize(build_bloom_filter(_candidate_duplicate_ids(keyed_df), "_id"))
    )
    candidates_df, unique_df = (
        keyed_df.join(bloom, matches_bloom_filter("_id"), how).drop("_id")
        for how in ("left_semi", "left_anti")
    )
    return unique_df.unionByName(deduplicate(materialize(candidates_df), key))


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``df.distinct()``, using partitions small enough to sort in memory.

    A plain ``distinct`` runs a map-side hash aggregation on each file split, which spills nearly
    every row and removes very few. Here only rows with a hot integer ``key`` take that path. The
    rest are first repartitioned by buckets of adjacent keys, which compress well.
    """
    num_tasks = estimate_task_count(df)
    if num_tasks == 1:
        return df.distinct()
    hot_keys = materialize(estimate_hot_keys(df, [key]))
    if hot_keys.isEmpty():
        return _deduplicate_by_bucket(df, key, num_tasks)
    marked_df = mark_hot_keys(df, hot_keys, [key])
    regular_df = marked_df.filter(F.isnull("_slices")).drop("_slices")
    hot_df = marked_df.filter(F.isnotnull("_slices")).drop("_slices")
    return _deduplicate_by_bucket(regular_df, key, num_tasks).unionByName(
        hot_df.distinct()
    )


def _candidate_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return each repeated ``_id``, plus all ids whose packed counters may have overflowed."""
    max_index = (1 << _COUNTER_INDEX_BITS) - 1
    max_count = (1 << _COUNTER_WIDTH_BITS) - 1
    increment = F.expr(f"shiftleft(1L, int(_id & {max_index}) * {_COUNTER_WIDTH_BITS})")
    counters = df.groupBy(F.col("_id").bitwiseAND(~max_index).alias("first")).agg(
        (F.count("*") - F.bit_count(F.bit_or(increment))).alias("copies"),
        (F.try_sum(increment) - F.bit_or(increment)).alias("by_place"),
    )
    duplicate_count = F.expr(
        f"shiftright(by_place, place * {_COUNTER_WIDTH_BITS}) & {max_count}"
    )
    return (
        counters.filter(F.col("copies") > 0)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(max_index))))
        .filter((F.col("copies") > max_count) | (duplicate_count > 0))
        .select((F.col("first") + F.col("place")).alias("_id"))
    )


def _deduplicate_by_bucket(df: DataFrame, key: str, num_tasks: int) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    bucketed_df = df.withColumn("_run", F.shiftright(key, _ID_BUCKET_BITS))
    return (
        bucketed_df.repartition(max(num_tasks, parallelism), "_run")
        .distinct()
        .drop("_run")
    )
