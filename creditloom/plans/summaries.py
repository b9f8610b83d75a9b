"""Table and column statistics for the tables that a build wrote to the warehouse."""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
)

from creditloom.functions.numbers import zero_if_null
from creditloom.operators.frames import literal_frame, union_by_name
from creditloom.storage.warehouse import Warehouse

_CELL_TYPES = {"whole": "bigint", "fraction": "decimal(18,2)", "text": "string"}


def table_summary(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Count each table's rows, columns and, if it has a ``loan_id``, distinct loans."""

    def summarise_table(name: str) -> DataFrame:
        table = warehouse.read(name)
        loan_count = (
            F.count_distinct("loan_id") if "loan_id" in table.columns else F.lit(None)
        )
        return table.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
            loan_count.cast("bigint").alias("loan_count"),
        )

    return union_by_name(map(summarise_table, table_names))


def column_summary(warehouse: Warehouse, table_names: Iterable[str]) -> DataFrame:
    """Return control totals per table and column: row, null and distinct counts and the exact sum."""
    tables = {name: warehouse.read(name) for name in table_names}
    column_metadata = literal_frame(
        warehouse.spark,
        [
            (name, field.name, position, isinstance(field.dataType, NumericType))
            for name, table in tables.items()
            for position, field in enumerate(table.schema)
        ],
        "table_name string, column_name string, place int, numeric boolean",
    )
    column_keys = ["table_name", "place"]
    cells = union_by_name(
        _unpivot_cells(tables[name]).withColumn("table_name", F.lit(name))
        for name in tables
    )
    value_counts = cells.groupBy(*column_keys, *_CELL_TYPES).count()
    frequency = F.col("count")
    numeric_value = F.when(
        F.col("numeric"), F.coalesce("whole", "fraction").cast("decimal(22,2)")
    )
    is_null = F.isnull("whole") & F.isnull("fraction") & F.isnull("text")
    totals = (
        value_counts.join(F.broadcast(column_metadata), column_keys)
        .groupBy(column_keys)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(is_null, frequency)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.sum(numeric_value * frequency).alias("total"),
        )
    )
    return column_metadata.join(totals, column_keys, "left").select(
        "table_name",
        "column_name",
        (F.col("place") + 1).alias("column_position"),
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "total",
    )


def _unpivot_cells(table: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its column index (``place``) and value in a typed column."""
    return table.select(F.inline(F.array(*map(_cell_struct, count(), table.schema))))


def _cell_struct(place: int, field: StructField) -> Column:
    value = (
        F.unix_date(field.name) if field.dataType == DateType() else F.col(field.name)
    )
    if isinstance(field.dataType, IntegralType | DateType):
        target_col = "whole"
    else:
        target_col = "fraction" if isinstance(field.dataType, DecimalType) else "text"
    typed_cols = (
        (value if name == target_col else F.lit(None)).cast(data_type).alias(name)
        for name, data_type in _CELL_TYPES.items()
    )
    return F.struct(F.lit(place).alias("place"), *typed_cols)
