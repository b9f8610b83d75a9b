"""Tests that table updates avoid redundant scans of their input and target tables."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, zip_longest
from unittest.mock import patch

import pytest

from creditloom.operators.frames import literal_frame
from creditloom.plans.ledger import StoredLedger
from creditloom.plans.versions import LedgerHistory
from creditloom.schemas import source_schema
from creditloom.storage.keyed import AppendOnlyTable, MergeOnReadTable
from creditloom.storage.scratch import materialize
from creditloom.streaming.inbox import read_inbox
from creditloom.streaming.ledger import INGESTED_TABLE, REJECTS_TABLE, ingest_entries
from tests.helpers import physical_plan, row_counts, table
from tests.ledger_rows import make_entry

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

# All ledger entries and feed records in this module are synthetic test data.
TRANS_SCHEMA = "trans_id long, balance long"
FEED_RECORD_SCHEMA = f"{TRANS_SCHEMA}, delivered_at timestamp_ntz, feed_id long"
RAW_TRANS_SCHEMA = source_schema("raw_trans")


@pytest.fixture(params=["broadcast", "crowded sieve"])
def either_lookup(request, configure):
    """Look up keys with either a broadcast join or a saturated Bloom filter that passes every row."""
    configure({BROADCAST_THRESHOLD_KEY: "10m" if request.param == "broadcast" else -1})
    bloom_exprs = {"word": "0L", "bits": "1L", "passes": "_bits = 1"}
    with patch("creditloom.storage.keyed._sieve_terms", return_value=bloom_exprs):
        yield


@pytest.fixture
def ingest(spark, warehouse, tmp_path):
    """Return a function that ingests raw entries as a new micro-batch."""

    def run_batch(*entries):
        inbox = str(tmp_path / "inbox")
        batch_df = literal_frame(spark, entries, RAW_TRANS_SCHEMA)
        batch_df.coalesce(1).write.parquet(inbox, "append")
        stream_df = read_inbox(spark, inbox, "raw_trans", files_per_batch=1)
        ingest_entries(stream_df, warehouse).awaitTermination()

    return run_batch


def test_merge_scans_stored_ledger_once(spark, warehouse, configure):
    configure(
        {BROADCAST_THRESHOLD_KEY: -1, "spark.sql.maxMetadataStringLength": 10_000}
    )
    ledger = StoredLedger(warehouse)
    ledger.start_from(table(spark, TRANS_SCHEMA, "1,0\n2,0"))
    ledger.merge(table(spark, FEED_RECORD_SCHEMA, "1,5,2002-01-10,1"))
    with patch.object(warehouse, "append", wraps=warehouse.append) as append_spy:
        ledger.merge(table(spark, FEED_RECORD_SCHEMA, "2,6,2002-01-11,2"))
    _, changes_df = append_spy.call_args.args
    assert physical_plan(changes_df).count("_base/ledger") == 1
    assert physical_plan(changes_df).count("SortMergeJoin") == 1


@pytest.mark.usefixtures("either_lookup")
def test_lookup_returns_current_rows_for_updated_deleted_and_duplicate_keys(
    spark, warehouse
):
    target = MergeOnReadTable(warehouse, "revised", "trans_id")
    target.start_from(
        lambda: table(spark, TRANS_SCHEMA, ",0\n1,0\n1,1\n2,0\n2,1\n3,0\n4,0\n5,0")
    )
    target.upsert(
        table(spark, TRANS_SCHEMA, "2,7\n2,7\n6,7"),
        removing=table(spark, TRANS_SCHEMA, "3\n4"),
    )
    target.upsert(table(spark, TRANS_SCHEMA, "4,8\n6,"))
    keys_df = literal_frame(
        spark, [(key,) for key in (None, 1, 2, 2, 3, 4, 6, 7)], "trans_id long"
    )
    assert row_counts(target.matching(keys_df)) == Counter(
        [(1, 0), (1, 1), (2, 7), (4, 8), (6, None)]
    )
    assert row_counts(target.matching(keys_df, exactly=False)) <= row_counts(
        target.read()
    )


@pytest.mark.usefixtures("either_lookup")
def test_merge_handles_null_ids_duplicate_ids_and_empty_feed(spark, warehouse):
    ledger = StoredLedger(warehouse)
    ledger.start_from(table(spark, TRANS_SCHEMA, ",0\n,0\n1,0\n1,1\n2,0\n2,1"))
    ledger.merge(
        table(
            spark,
            FEED_RECORD_SCHEMA,
            "2,,2002-01-10,1\n3,5,2002-01-10,2\n,5,2002-01-10,3",
        )
    )
    ledger.merge(literal_frame(spark, [], FEED_RECORD_SCHEMA))
    ledger.merge(
        table(
            spark,
            FEED_RECORD_SCHEMA,
            "2,6,2002-01-09,4\n3,6,2002-01-10,5\n,5,2002-01-10,3",
        )
    )
    assert row_counts(ledger.read().select("trans_id", "balance", "origin")) == {
        (None, 0, "extract"): 1,
        (1, 0, "extract"): 1,
        (1, 1, "extract"): 1,
        (2, None, "updated"): 1,
        (3, 6, "inserted"): 1,
    }
    assert warehouse.read("feed_rejects").select("feed_id").collect() == [(3,)]


@pytest.mark.parametrize(("stored_ids", "sieves"), [(1000, 0), (50_000, 1)])
def test_insert_joins_once_and_uses_bloom_filter_only_for_much_larger_target(
    spark, warehouse, configure, stored_ids, sieves
):
    configure({BROADCAST_THRESHOLD_KEY: -1})
    target = AppendOnlyTable(warehouse, "growing", "id")
    target.prepare(spark.range(0))
    target.insert_new(spark.range(stored_ids))
    with patch.object(warehouse, "append", wraps=warehouse.append) as append_spy:
        target.insert_new(spark.range(-500, 500))
    _, inserted_df = append_spy.call_args.args
    assert physical_plan(inserted_df).count("SortMergeJoin") == 1
    assert physical_plan(inserted_df).count("BroadcastHashJoin") == sieves
    assert physical_plan(inserted_df).count("FileScan") == 2 + sieves
    assert row_counts(target.read()) == row_counts(spark.range(-500, stored_ids))


@pytest.mark.usefixtures("either_lookup")
def test_ingest_handles_null_ids_duplicate_ids_and_empty_batches(warehouse, ingest):
    ingest()
    ingest(make_entry(None, 1, "010101", 0), *[make_entry(9, 1, None, 0)] * 2)
    ingest(*[make_entry(1, 1, "010101", 0)] * 2, make_entry(2, 1, "010101", 0))
    same_id_entries = [
        make_entry(3, 1, "010101", balance) for balance in (None, None, 1)
    ]
    ingest(
        make_entry(1, 1, "010101", 7),
        *same_id_entries,
        make_entry(2, None, "010101", 0),
    )
    ingested_df = warehouse.read(INGESTED_TABLE).select("trans_id", "balance")
    assert row_counts(ingested_df) == Counter([(1, 0), (2, 0), (3, None), (3, 1)])
    rejected_df = warehouse.read(REJECTS_TABLE).select("trans_id", "part")
    assert row_counts(rejected_df) == Counter([(None, 1), (9, 1), (9, 1), (2, 3)])


def test_version_numbering_materializes_feed_records_once(spark, warehouse):
    history = LedgerHistory(warehouse)
    history.start_from(table(spark, TRANS_SCHEMA, "1,0"))
    with patch(
        "creditloom.plans.versions.materialize", wraps=materialize
    ) as materialize_spy:
        history.add(table(spark, FEED_RECORD_SCHEMA, "1,5,2002-01-10,1"))
    assert (
        sum(
            "feed_id" in call.args[0].columns for call in materialize_spy.call_args_list
        )
        == 1
    )


def test_history_handles_null_ids_duplicate_ids_and_empty_feed(spark, warehouse):
    history = LedgerHistory(warehouse)
    history.start_from(table(spark, TRANS_SCHEMA, ",0\n1,0\n1,1\n2,\n2,"))
    history.add(literal_frame(spark, [], FEED_RECORD_SCHEMA))
    feed_df = table(
        spark, FEED_RECORD_SCHEMA, "2,,2002-01-10,1\n3,,2002-01-10,2\n,5,2002-01-10,3"
    )
    history.add(feed_df.union(feed_df))
    versions_df = history.read().select("trans_id", "version", "balance", "feed_id")
    initial_versions = [
        (None, 1, 0, None),
        (1, 1, 0, None),
        (1, 1, 1, None),
        (2, 1, None, None),
    ]
    assert row_counts(versions_df) == Counter([*initial_versions, (3, 1, None, 2)])
    assert warehouse.read("feed_rejects").select("feed_id").collect() == [(3,)]


def test_unchanged_records_spanning_partitions_create_no_new_versions(
    spark, warehouse, configure
):
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16})
    balances = [0] * 40 + [None] * 50 + [1, 2] * 20 + [2] * 45 + [0] * 35
    first_day = datetime(2002, 1, 1)
    feed = [
        (1, balance, first_day + timedelta(i // 3), i)
        for i, balance in enumerate(balances)
    ]
    history = LedgerHistory(warehouse)
    history.start_from(table(spark, TRANS_SCHEMA, "1,0"))
    history.add(literal_frame(spark, feed, FEED_RECORD_SCHEMA))

    runs = groupby([(1, 0, None, None), *feed], key=lambda record: record[1])
    run_starts = [next(run)[1:] for _, run in runs]
    periods = zip_longest(
        run_starts, [delivered_at for _, delivered_at, _ in run_starts[1:]]
    )
    expected = [
        (version, *start, end) for version, (start, end) in enumerate(periods, 1)
    ]
    versions_df = history.read().select(
        "version", "balance", "valid_from", "feed_id", "valid_to"
    )
    assert row_counts(versions_df) == Counter(expected)
