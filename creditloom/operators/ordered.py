"""Skew-resistant window lookups of each key's previous values, in booking order."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.frames import filter_dated
from creditloom.operators.skew import estimate_hot_keys, mark_hot_keys
from creditloom.storage.scratch import materialize
from creditloom.storage.sizes import exceeds_skew_threshold

# Split the 64-bit sequence number into three levels so no hot-key window exceeds 2 ** 24 rows.
ID_BUCKET_BITS = 16
_ID_RANGE_BITS = 40


def with_previous(
    df: DataFrame, key: str, seq_col: str, exprs: Mapping[str, Column]
) -> DataFrame:
    """Add the last non-null value of each of ``exprs`` over the key's preceding rows.

    Rows are ordered by ``date``, then by the bigint ``seq_col``. Rows with a null key or date
    cannot be ordered and are dropped, and duplicates are removed.

    A regular key uses a single window partition. A hot key is split into blocks of one day and at
    most 65,536 consecutive sequence numbers, and values are carried forward from earlier blocks.
    """
    if not exceeds_skew_threshold(df):
        return _with_previous_by_group(filter_dated(df, key), [key], seq_col, exprs)
    marked_df = mark_hot_keys(df, materialize(estimate_hot_keys(df, [key])), [key])
    regular_df = filter_dated(
        marked_df.filter(F.isnull("_slices")).drop("_slices"), key
    )
    hot_df = filter_dated(marked_df.filter(F.isnotnull("_slices")).drop("_slices"), key)
    hot_result = _with_previous_by_block(hot_df, key, seq_col, exprs)
    return _with_previous_by_group(regular_df, [key], seq_col, exprs).unionByName(
        hot_result
    )


def _with_previous_by_group(
    df: DataFrame, keys: list[str], seq_col: str, exprs: Mapping[str, Column]
) -> DataFrame:
    order_cols = ["date", seq_col]
    # The window sort makes duplicates adjacent, so deduplication needs no extra shuffle.
    is_duplicate = (
        F.lag(seq_col)
        .over(Window.partitionBy(keys).orderBy(order_cols))
        .eqNullSafe(F.col(seq_col))
    )
    window_exprs = {
        **_previous_value_columns(exprs, keys, order_cols),
        "_copy": is_duplicate,
    }
    return (
        df.withColumns(exprs)
        .withColumns(window_exprs)
        .filter(~F.col("_copy"))
        .drop("_copy")
    )


def _with_previous_by_block(
    df: DataFrame, key: str, seq_col: str, exprs: Mapping[str, Column]
) -> DataFrame:
    buckets = {
        "_day": F.unix_date("date"),
        "_range": F.shiftright(seq_col, _ID_RANGE_BITS),
        "_run": F.shiftright(seq_col, ID_BUCKET_BITS),
    }
    keys = [key, *buckets]
    last_df = materialize(
        _last_values(df.withColumns({**buckets, **exprs}), exprs, keys, seq_col)
    )
    # Deduplicate first: a key may be hot due to duplicates of one row, which would share a block.
    local_df = _with_previous_by_group(
        df.distinct().withColumns(buckets), keys, seq_col, exprs
    )
    return _coalesce_from(
        local_df, _preceding_block_values(last_df, exprs, keys), keys, exprs
    ).drop(*buckets)


def _preceding_block_values(
    last_df: DataFrame, names: Iterable[str], keys: list[str]
) -> DataFrame:
    """Derive the values preceding each block from per-block last values, recursing by level."""
    *parent_keys, order_col = keys
    local_df = last_df.withColumns(
        _previous_value_columns(names, parent_keys, [order_col])
    )
    if len(parent_keys) == 1:
        return local_df
    parent_df = _preceding_block_values(
        _last_values(last_df, names, parent_keys, order_col), names, parent_keys
    )
    return _coalesce_from(local_df, parent_df, parent_keys, names)


def _previous_value_columns(
    names: Iterable[str], keys: Sequence[str], order_cols: Sequence[str]
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {name: F.last(name, ignorenulls=True).over(window) for name in names}


def _last_values(
    df: DataFrame, names: Iterable[str], keys: Sequence[str], order_col: str
) -> DataFrame:
    aggs = [
        F.max_by(name, F.when(F.isnotnull(name), F.col(order_col))).alias(name)
        for name in names
    ]
    return df.groupBy(*keys).agg(*aggs)


def _coalesce_from(
    df: DataFrame, fallback_df: DataFrame, join_keys: list[str], names: Iterable[str]
) -> DataFrame:
    aliases = {name: f"_earlier_{name}" for name in names}
    joined = df.join(fallback_df.withColumnsRenamed(aliases), join_keys, "left")
    filled = joined.withColumns(
        {name: F.coalesce(name, alias) for name, alias in aliases.items()}
    )
    return filled.drop(*aliases.values())
