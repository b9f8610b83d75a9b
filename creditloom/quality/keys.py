"""Checks for duplicate ids and broken foreign keys. The extracts enforce no constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numbers import zero_if_null
from creditloom.operators.frames import union_by_name
from creditloom.schemas import record_id

# (child, parent) table pairs. The foreign key has the same name as the parent's id column.
FOREIGN_KEYS = (
    ("account", "district"),
    ("client", "district"),
    ("disp", "client"),
    ("disp", "account"),
    ("card", "disp"),
    ("order", "account"),
    ("loan", "account"),
    ("trans", "account"),
)


def key_integrity_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count the rows where it is null or has no matching parent."""
    return union_by_name(
        _check_foreign_key(tables, child, parent) for child, parent in FOREIGN_KEYS
    )


def repeated_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate ids in each table with their row counts."""
    ids = union_by_name(
        df.select(
            F.lit(kind).alias("table_name"), F.col(record_id(kind)).alias("record_id")
        )
        for kind, df in tables.items()
    )
    id_counts = ids.groupBy("table_name", "record_id").agg(F.count("*").alias("copies"))
    return id_counts.filter(F.col("copies") > 1)


def _check_foreign_key(
    tables: Mapping[str, DataFrame], child: str, parent: str
) -> DataFrame:
    key = record_id(parent)
    child_keys = tables[child].select(
        key, F.lit(1).alias("uses"), F.lit(False).alias("known")
    )
    parent_keys = tables[parent].select(
        key, F.lit(0).alias("uses"), F.lit(True).alias("known")
    )
    # Grouping the union needs only one shuffle, and partial aggregation reduces hot keys before it.
    by_key = (
        union_by_name([child_keys, parent_keys])
        .groupBy(key)
        .agg(F.sum("uses").alias("uses"), F.max("known").alias("known"))
    )
    row_count = F.col("uses")
    is_orphan = F.isnotnull(key) & ~F.col("known")
    return by_key.select(
        F.lit(child).alias("table_name"),
        F.lit(key).alias("column_name"),
        zero_if_null(F.sum(row_count)).alias("row_count"),
        zero_if_null(F.sum(F.when(F.isnull(key), row_count))).alias("null_rows"),
        zero_if_null(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
