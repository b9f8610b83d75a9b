"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports pushdown."""
    return df.where(reduce(and_, map(F.isnotnull, columns)))


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so columns are evaluated once, separately from later operators.

    Spark inlines a column's expression into every filter on it, and whole-stage codegen fuses
    operators into one method, which the JVM will not JIT-compile beyond 8,000 bytes. A generator
    over all columns prevents both without changing the rows.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def with_date_barrier(df: DataFrame) -> DataFrame:
    """Like :func:`with_optimizer_barrier`, but only for ``date``, to preserve column pruning."""
    return df.withColumn("date", F.explode(F.array("date")))


def filter_dated(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in ``date`` or any of ``columns``."""
    return filter_not_null(with_date_barrier(df), "date", *columns)


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Emit each row ``num_copies`` times (at least once), indexed from 0 in ``index_col``."""
    last = F.greatest(num_copies - 1, F.lit(0))
    start = F.col(index_col)
    # Explode in two steps to keep the arrays small, even for a billion copies.
    chunks = df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), last, F.lit(1 << 16)))
    )
    return chunks.withColumn(
        index_col, F.explode(F.sequence(start, F.least(start + 0xFFFF, last)))
    )


def update_where(
    df: DataFrame, name: str, value: Column | None, condition: Column
) -> DataFrame:
    """Set a column to ``value`` where ``condition`` is true, preserving its data type."""
    value = F.lit(value).cast(df.schema[name].dataType)
    return df.withColumn(name, F.when(condition, value).otherwise(F.col(name)))


def move_column(df: DataFrame, name: str, after: str) -> DataFrame:
    """Move column ``name`` so that it immediately follows column ``after``."""
    columns = [column for column in df.columns if column != name]
    columns.insert(columns.index(after) + 1, name)
    return df.select(columns)


def literal_frame(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small or empty DataFrame that has size statistics and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_like(template: DataFrame) -> DataFrame:
    """Create an empty DataFrame with the schema of ``template``, which may be streaming."""
    return literal_frame(template.sparkSession, [], template.schema)
