"""Tests that ledger history applies a change feed and is read without shuffling unchanged entries."""

from unittest.mock import patch

import pytest

from creditloom.plans.versions import LedgerHistory
from creditloom.storage.keyed import MergeOnReadTable
from creditloom.storage.sizes import TASK_BYTES_SETTING
from tests.helpers import physical_plan, row_counts

NUM_TRANSACTIONS = 20_000


@pytest.fixture(autouse=True)
def too_large_to_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


def count_shuffled_rows(df):
    """Count shuffle records written. The DataFrame must have been collected with AQE disabled."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def history(spark, warehouse, configure):
    """Build a history of synthetic zero-balance entries, with a feed updating every 100th balance to 1."""
    history = LedgerHistory(warehouse)
    history.start_from(
        spark.range(NUM_TRANSACTIONS).selectExpr("id trans_id", "0 balance")
    )
    delivery_exprs = "TIMESTAMP_NTZ '2002-01-10' delivered_at", "id feed_id"
    history.add(
        spark.range(0, NUM_TRANSACTIONS, 100).selectExpr(
            "id trans_id", "1 balance", *delivery_exprs
        )
    )
    configure({"spark.sql.adaptive.enabled": False})
    return history


def test_as_of_read_does_not_shuffle_unchanged_entries(history):
    for as_of_date, expected_balance in ("2002-01-09", 0), ("2002-01-10", 1):
        snapshot_df = history.as_of(as_of_date)
        expected = [
            (i, 0 if i % 100 else expected_balance) for i in range(NUM_TRANSACTIONS)
        ]
        assert sorted(snapshot_df.collect()) == expected
        assert count_shuffled_rows(snapshot_df) < NUM_TRANSACTIONS / 10


def test_sparse_key_lookup_shuffles_few_unmatched_rows(spark, warehouse, configure):
    configure({"spark.sql.adaptive.enabled": False})
    table = MergeOnReadTable(warehouse, "large", "id")
    table.start_from(lambda: spark.range(NUM_TRANSACTIONS))
    matched_df = table.matching(
        spark.range(0, NUM_TRANSACTIONS, 100).selectExpr("int(id) id")
    )
    assert sorted(matched_df.collect()) == [
        (i,) for i in range(0, NUM_TRANSACTIONS, 100)
    ]
    assert count_shuffled_rows(matched_df) < NUM_TRANSACTIONS / 10


def test_bloom_filter_false_positives_are_neither_dropped_nor_matched(spark, warehouse):
    base_df = spark.range(-5000, 5000).selectExpr(
        "nullif(id, 1) id", "xxhash64(id) value"
    )
    updates_df = base_df.filter("id % 100 = 0").selectExpr("id", "0L value")
    table = MergeOnReadTable(warehouse, "crowded", "id")
    with patch("creditloom.storage.keyed._SIEVE_WORDS", 2):
        table.start_from(lambda: base_df)
        table.upsert(updates_df)
        assert row_counts(table.matching(updates_df)) == row_counts(updates_df)
    assert row_counts(table.read()) == row_counts(
        base_df.filter("NOT id % 100 <=> 0").union(updates_df)
    )


def test_full_history_read_does_not_shuffle_unchanged_entries(history):
    versions_df = history.read().select("trans_id", "version", "balance")
    expected = [(i, 1, 0) for i in range(NUM_TRANSACTIONS)] + [
        (i, 2, 1) for i in range(0, NUM_TRANSACTIONS, 100)
    ]
    assert sorted(versions_df.collect()) == sorted(expected)
    assert count_shuffled_rows(versions_df) < NUM_TRANSACTIONS / 10


def test_initial_load_does_not_shuffle_or_sort_unique_rows(spark, warehouse, configure):
    configure({TASK_BYTES_SETTING: 10_000, "spark.sql.adaptive.enabled": False})
    ids_df = spark.range(NUM_TRANSACTIONS).union(spark.range(0, NUM_TRANSACTIONS, 100))
    with patch.object(warehouse, "replace", wraps=warehouse.replace) as replace_spy:
        LedgerHistory(warehouse).start_from(
            ids_df.selectExpr("id trans_id", "0 balance")
        )
    _, initial_df = replace_spy.call_args_list[0].args
    assert sorted(row.trans_id for row in initial_df.collect()) == list(
        range(NUM_TRANSACTIONS)
    )
    assert count_shuffled_rows(initial_df) < NUM_TRANSACTIONS / 10
    assert "Sort" not in physical_plan(initial_df)


def test_versions_are_numbered_across_and_within_range_partitions(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    history = LedgerHistory(warehouse)
    history.start_from(spark.range(100).selectExpr("id trans_id", "0L balance"))
    # The synthetic feed updates every entry once, then changes entry 50 on every third record.
    record_exprs = (
        "if(id < 100, id, 50) trans_id",
        "if(id < 100, 1, (id - 94) div 3) balance",
    )
    delivery_exprs = (
        "timestampadd(DAY, id, TIMESTAMP_NTZ '2002-01-10') delivered_at",
        "id feed_id",
    )
    history.add(spark.range(400).selectExpr(*record_exprs, *delivery_exprs))
    versions = history.read().collect()
    expected = [(i, n + 1, n) for i in range(100) for n in range(102 if i == 50 else 2)]
    assert sorted(row[:3] for row in versions) == expected
    start_times = {row[:2]: row.valid_from for row in versions}
    assert all(
        row.valid_to == start_times.get((row.trans_id, row.version + 1))
        for row in versions
    )
