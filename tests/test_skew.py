"""Tests that operators stay correct and balance partitions when a hot key has a third of the rows."""

from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditloom import Bank
from creditloom.features.history import history_entries, monthly_history
from creditloom.features.holders import cards_before_loan
from creditloom.operators.measures import count_measure, max_measure
from creditloom.operators.ordered import ID_BUCKET_BITS, with_previous
from creditloom.operators.point_in_time import totals_as_of, with_next_anchor_cutoff
from creditloom.operators.skew import (
    estimate_hot_keys,
    many_to_many_join,
    salted_join,
    adaptive_skew_join,
)
from creditloom.storage.scratch import materialize
from creditloom.storage.sizes import fits_broadcast
from tests.helpers import physical_plan, row_counts

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 30_000


def make_skewed_df(spark, hot_key, id_column="id", rows=NUM_ROWS):
    """Build a DataFrame where a third of the rows have ``hot_key`` and the rest are keyed by their ID."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(rows).select(
        key.cast("bigint").alias("key"), F.col("id").alias(id_column)
    )


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_tasks(configure):
    configure({"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False})


@pytest.mark.parametrize("heavy_key", [7, None])
def test_detects_only_the_hot_key(spark, heavy_key):
    hot_keys_df = estimate_hot_keys(make_skewed_df(spark, heavy_key), ["key"]).select(
        "_heavy_key.key", "_slices"
    )
    [(key, num_salts)] = hot_keys_df.collect()
    assert key == heavy_key
    assert 8 <= num_salts <= 14


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("heavy_key", [7, None])
def test_salting_distributes_hot_key_across_partitions(spark, heavy_key):
    left = make_skewed_df(spark, heavy_key)
    right = spark.range(NUM_ROWS).toDF("key")
    assert get_max_partition_fraction(left.join(right, "key", "left")) > 0.33
    assert get_max_partition_fraction(salted_join(left, right, "key", "left")) < 0.08


@pytest.mark.usefixtures("many_tasks")
def test_salting_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = make_skewed_df(spark, 7).drop("id")
    assert (
        get_max_partition_fraction(
            salted_join(duplicates_df, spark.range(NUM_ROWS).toDF("key"), "key")
        )
        < 0.16
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("heavy_left", "heavy_right"), [(7, 8), (7, 7), (None, None), (-1, -2)]
)
def test_salting_both_sides_matches_unsalted_join(spark, how, heavy_left, heavy_right):
    left = make_skewed_df(spark, heavy_left, rows=900)
    right = make_skewed_df(spark, heavy_right, "other", rows=600)
    salted_df = salted_join(left, right, "key", how, skewed="both")
    assert row_counts(salted_df) == row_counts(left.join(right, "key", how))
    assert row_counts(many_to_many_join(left, right, "key", how)) == row_counts(
        salted_df
    )


def test_hot_account_join_output_stays_balanced_with_aqe(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": "10m",
        }
    )
    ids_df = spark.range(3000)
    skewed_df = make_skewed_df(spark, 0, rows=3000)
    tables = {
        "client": ids_df.toDF("client_id"),
        "disp": ids_df.selectExpr(
            "id disp_id", "id client_id", "id account_id", "'OWNER' type"
        ),
        "card": skewed_df.selectExpr(
            "id card_id", "key disp_id", "DATE '2000-01-01' issued"
        ),
        "loan": skewed_df.selectExpr(
            "id loan_id", "key account_id", "DATE '2001-01-01' date"
        ),
    }
    assert get_max_partition_fraction(cards_before_loan(Bank(tables.get))) < 0.2


def test_join_of_small_tables_is_not_considered_broadcastable(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert fits_broadcast(make_skewed_df(spark, 7))
    assert not fits_broadcast(
        make_skewed_df(spark, 7).join(make_skewed_df(spark, 7, "other"), "key")
    )


def test_each_loan_joins_one_total_per_month_regardless_of_loans_per_account(spark):
    days_df = spark.range(366).selectExpr(
        "id", "1 account_id", "DATE '2000-01-01' + int(id) date"
    )
    loans_df = days_df.selectExpr(
        "id loan_id", "*", "1 duration", "1 payments", "'A' status"
    )
    with patch(
        "creditloom.features.history.salted_join", wraps=salted_join
    ) as join_spy:
        monthly_df = monthly_history(
            history_entries(days_df, loans_df), loans_df, {"entries": count_measure()}
        )
    assert salted_join(*join_spy.call_args.args).count() <= 366 * 13
    prior_counts_df = monthly_df.groupBy("loan_id").sum("entries")
    assert sorted(prior_counts_df.collect()) == [(day, day) for day in range(1, 366)]


def test_adaptive_skew_join_splits_partitions_between_aggregations_on_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = make_skewed_df(spark, 7)
    counts_df = df.groupBy("key").count()
    baseline_df, skew_join_df = (
        joined_df.groupBy("key").sum("id", "count")
        for joined_df in (
            df.join(counts_df, "key"),
            adaptive_skew_join(df, counts_df, "key"),
        )
    )
    assert row_counts(baseline_df) == row_counts(skew_join_df)
    assert "skew=true" not in physical_plan(baseline_df)
    assert "skew=true" in physical_plan(skew_join_df)


def test_totals_as_of_scales_linearly_with_hot_key_in_facts_and_anchors(spark):
    # Joining these facts and anchors directly would produce 10 billion rows.
    day = F.date_from_unix_date((F.col("id") % 100).cast("int"))
    df = materialize(make_skewed_df(spark, -1, rows=300_000).withColumn("date", day))
    measures = {"earlier": count_measure(), "latest": max_measure("date")}
    totals_df = totals_as_of(
        with_next_anchor_cutoff(df, df, "key"), df, "key", measures
    )
    summary_df = totals_df.groupBy(
        F.col("key") == -1, "earlier", F.datediff("date", "latest")
    ).count()
    expected = {(True, 1000 * days, 1, 1000) for days in range(1, 100)}
    expected |= {(True, None, None, 1000), (False, None, None, 200_000)}
    assert set(summary_df.collect()) == expected


def test_bucketed_with_previous_matches_single_window_per_key(spark):
    row_id = F.col("id")
    df = make_skewed_df(spark, 7).select(
        (F.col("key") % 500).alias("key"),
        F.date_from_unix_date(F.pmod(F.hash(row_id), 40)).alias("date"),
        (
            F.shiftleft(row_id, ID_BUCKET_BITS - 12) + F.shiftleft(row_id % 5 - 2, 50)
        ).alias("serial"),
        F.when(row_id % 501 == 0, row_id).alias("rare"),
    )
    values = {"previous": F.col("serial"), "previous_rare": F.col("rare")}
    window = Window.partitionBy("key").orderBy("date", "serial")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {name: F.last(values[name], True).over(window) for name in values}
    )
    duplicated_df = df.union(df.filter(F.col("serial") % 3 == 0))
    assert row_counts(
        with_previous(duplicated_df, "key", "serial", values)
    ) == row_counts(expected_df)
