"""Test deduplication and how its task count scales with table size."""

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from creditloom.operators.copies import deduplicate_with_minimal_shuffle, deduplicate
from creditloom.operators.frames import literal_frame
from creditloom.plans.ledger import StoredLedger
from creditloom.storage.scratch import materialize
from creditloom.storage.sizes import (
    TASK_BYTES_SETTING,
    estimate_input_bytes,
    estimate_task_count,
)
from tests.helpers import row_counts
from tests.test_skew import get_max_partition_fraction, make_skewed_df


@pytest.mark.parametrize("heavy_key", [7, None])
def test_deduplicates_hot_key_without_partition_skew(spark, configure, heavy_key):
    configure(
        {
            TASK_BYTES_SETTING: 10_000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    skewed_df = make_skewed_df(spark, heavy_key)
    deduplicated_df = deduplicate(
        skewed_df.union(skewed_df.filter("id % 5 = 0")), "key"
    )
    assert row_counts(deduplicated_df) == row_counts(skewed_df)
    assert get_max_partition_fraction(deduplicated_df) < 0.2


def test_handles_null_negative_and_non_unique_rare_keys(spark, configure):
    configure({TASK_BYTES_SETTING: 100_000})
    df = spark.range(-15_000, 15_000).selectExpr(
        "nullif(id div 4, 0) key", "nullif(id % 3, 0) v"
    )
    assert row_counts(deduplicate(df, "key")) == row_counts(df.distinct())


def test_task_count_defaults_to_shuffle_partitions_when_size_is_unknown(spark):
    assert (
        estimate_task_count(spark.sparkContext.parallelize([(1,)]).toDF("key long"))
        == 8
    )


def test_ledger_file_size_is_bounded_with_few_shuffle_partitions(
    spark, warehouse, configure
):
    trans_df = materialize(spark.range(100_000).selectExpr("id % 90000 trans_id"))
    configure(
        {
            TASK_BYTES_SETTING: estimate_input_bytes(trans_df) // 20,
            "spark.sql.shuffle.partitions": 2,
        }
    )
    StoredLedger(warehouse).start_from(trans_df)
    file_counts_df = warehouse.read("_base/ledger").groupBy(F.input_file_name()).count()
    rows_per_file = [row["count"] for row in file_counts_df.collect()]
    assert sum(rows_per_file) == 90_000
    assert max(rows_per_file) < 15_000


@pytest.mark.parametrize("sieve_words", [2, 1 << 20])
def test_minimal_shuffle_deduplication_handles_any_key_and_duplicate_count(
    spark, configure, sieve_words
):
    configure({TASK_BYTES_SETTING: 2000})
    key_counts = {key: 1 for key in range(-500, 500)} | {
        37 * i: abs(i) + 1 for i in range(-12, 13)
    }
    key_counts |= {None: 2, 2**63 - 1: 2, -(2**63): 3, 480: 5, 481: 5, 490: 3000}
    records = [(key, 0) for key, count in key_counts.items() for _ in range(count)] + [
        (5, 1),
        (6, None),
    ]
    df = materialize(literal_frame(spark, records, "key long, value int"))
    with patch("creditloom.storage.keyed._SIEVE_WORDS", sieve_words):
        assert row_counts(deduplicate_with_minimal_shuffle(df, "key")) == dict.fromkeys(
            records, 1
        )
