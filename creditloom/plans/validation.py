"""Publish bank tables without duplicates or broken foreign keys, and quarantine rejected rows."""

from collections.abc import Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning.tables import clean_table
from creditloom.concurrency import run_concurrently
from creditloom.operators.frames import replicate_rows, union_by_name
from creditloom.operators.skew import adaptive_skew_join
from creditloom.quality.keys import FOREIGN_KEYS
from creditloom.schemas import KINDS, record_id
from creditloom.storage.scratch import materialize
from creditloom.storage.warehouse import Warehouse

PUBLISHED = "published"

_REQUIRED_DATES = {"account": "date", "loan": "date", "trans": "date", "card": "issued"}
_PARENT_TABLES = {
    kind: [parent for child, parent in FOREIGN_KEYS if child == kind] for kind in KINDS
}


def publish_valid_records(
    raw_tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> None:
    """Clean and publish each table's valid records, and write the rest raw to ``<kind>_quarantine``.

    A quarantined row's ``outcome`` is the first applicable reason out of ``repeat``, ``no_date``,
    ``null_reference``, ``unknown_reference`` and ``rejected_parent``.
    """
    validated: dict[str, DataFrame] = {}

    def validate_table(kind: str) -> None:
        validated[kind] = materialize(
            _validate_records(kind, raw_tables[kind], validated)
        )

    def publish_table(kind: str) -> None:
        records = validated[kind]
        columns = raw_tables[kind].columns
        is_valid = F.col("outcome") == PUBLISHED
        warehouse.replace(
            kind, clean_table(kind, records.filter(is_valid).select(columns))
        )
        duplicates = replicate_rows(
            records.filter(F.col("count") > 1), F.col("count") - 1, "copy"
        )
        rejected = union_by_name(
            [
                records.filter(~is_valid),
                duplicates.withColumn("outcome", F.lit("repeat")),
            ]
        )
        warehouse.replace(_quarantine(kind), rejected.select(*columns, "outcome"))

    sorter = TopologicalSorter(_PARENT_TABLES)
    sorter.prepare()
    while ready := sorter.get_ready():
        run_concurrently(warehouse.spark, validate_table, ready)
        sorter.done(*ready)
    for kind in KINDS:
        warehouse.withdraw(kind)
        warehouse.withdraw(_quarantine(kind))
    run_concurrently(warehouse.spark, publish_table, KINDS)


def outcome_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored row count and sum of ids for each table and outcome."""

    def read_outcomes(kind: str) -> DataFrame:
        published = warehouse.read(kind).select(record_id(kind), F.lit(PUBLISHED))
        rejected = warehouse.read(_quarantine(kind)).select(record_id(kind), "outcome")
        return (
            published.union(rejected)
            .toDF("id", "outcome")
            .withColumn("table_name", F.lit(kind))
        )

    return (
        union_by_name(map(read_outcomes, KINDS))
        .groupBy("table_name", "outcome")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.col("id").cast("decimal(38,0)")).alias("id_total"),
        )
    )


def _validate_records(
    kind: str, raw_df: DataFrame, validated: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each distinct record with its row ``count`` and validation ``outcome``."""
    primary_key = record_id(kind)
    records = raw_df.groupBy(raw_df.columns).count()
    is_undated = F.lit(False)
    if kind in _REQUIRED_DATES:
        undated = clean_table(kind, raw_df).filter(F.isnull(_REQUIRED_DATES[kind]))
        undated_ids = undated.groupBy(primary_key).agg(F.lit(True).alias("undated"))
        records = records.join(undated_ids, primary_key, "left")
        is_undated = F.col("undated")

    has_null_ref = has_unknown_ref = has_rejected_parent = F.lit(False)
    for parent in _PARENT_TABLES[kind]:
        foreign_key = record_id(parent)
        outcome_col = f"{parent}_outcome"
        parent_outcomes = validated[parent].select(
            foreign_key, F.col("outcome").alias(outcome_col)
        )
        records = adaptive_skew_join(records, parent_outcomes, foreign_key, "left")
        has_null_ref |= F.isnull(foreign_key)
        has_unknown_ref |= F.isnull(outcome_col)
        has_rejected_parent |= F.col(outcome_col) != PUBLISHED

    outcome = (
        F.when(is_undated, "no_date")
        .when(has_null_ref, "null_reference")
        .when(has_unknown_ref, "unknown_reference")
        .when(has_rejected_parent, "rejected_parent")
        .otherwise(PUBLISHED)
    )
    return records.select(*raw_df.columns, "count", outcome.alias("outcome"))


def _quarantine(kind: str) -> str:
    return f"{kind}_quarantine"
