"""End-to-end tests for job reruns, crash recovery and incremental feed processing."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from creditloom import Bank, Warehouse
from creditloom.cleaning.tables import clean_trans
from creditloom.definitions import definition_sql
from creditloom.features.feature_set import OUTPUT_TABLE_NAMES, FeatureSet
from creditloom.models.queries import loan_loss_provisions
from creditloom.operators.frames import literal_frame
from creditloom.plans import queries
from creditloom.plans.build import build_features
from creditloom.plans.ledger import StoredLedger
from creditloom.plans.versions import LedgerHistory
from creditloom.schemas import source_schema
from creditloom.sources.archive import restore_extracts
from creditloom.storage.keyed import COMPACTION_SETTING
from tests.awkward_bank import write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import SimulatedCrashError, stopping
from tests.ledger_rows import delivery, make_entry, raw_loan


@pytest.fixture
def source(tmp_path):
    """Write loans for accounts 1-4 and a feed moving account 1's only transaction to account 2."""
    return write_tables(
        tmp_path,
        {
            "raw_loan": [
                raw_loan(100 + account, account, "000101")
                for account in (1, 2, 3, 4, 4)
            ],
            "raw_trans": [make_entry(i, i, "990101", 50) for i in (1, 3, 4, 4)],
            "trans_feed": [
                delivery(1, 5, make_entry(1, 2, "990101", 60)),
                delivery(2, 4, make_entry(1, 1, "990101", 0)),
                delivery(3, 4, make_entry(5, 3, "990202", 70)),
                delivery(4, 4, make_entry(None, 4, "990202", 80)),
            ],
        },
    )


def make_feed_df(spark, *records):
    return clean_trans(literal_frame(spark, records, source_schema("trans_feed")))


def test_resumed_build_reuses_completed_tables_and_replaces_stale_ones(
    spark, warehouse, awkward
):
    warehouse.replace("mldataset_1", spark.range(3))
    bank = Bank.from_raw(spark, awkward)
    patcher = patch(
        "creditloom.features.holders.cards_before_loan", side_effect=SimulatedCrashError
    )
    with patcher, pytest.raises(SimulatedCrashError):
        build_features(bank, warehouse)
    completed = [
        next(Path(warehouse.path(name)).glob("*.parquet"))
        for name in warehouse.tables()
    ]
    assert len(completed) == 8

    build_features(bank, warehouse, resume=True)
    assert all(path.exists() for path in completed)
    for table, name in OUTPUT_TABLE_NAMES.items():
        assert_same_rows(
            warehouse.read(name).toArrow(), run_sql(definition_sql(table), awkward)
        )


def test_training_set_from_extracts_matches_sql_without_a_warehouse(spark, awkward):
    features = FeatureSet(Bank.from_extracts(spark, restore_extracts(spark, awkward)))
    expected = run_sql(definition_sql("extracts_to_training_set"), awkward)
    assert_same_rows(features.training_dataset.toArrow(), expected)


def test_rewrite_recovers_idempotently_after_crash(spark, warehouse, awkward):
    with stopping(Warehouse, "_note_schema", call=2), pytest.raises(
        SimulatedCrashError
    ):
        queries.rewrite_stored_ledger(spark, awkward, warehouse.root)
    result_df = queries.rewrite_stored_ledger(spark, awkward, warehouse.root)
    assert_same_rows(
        result_df.toArrow(), run_sql(definition_sql("rewrite_stored_ledger"), awkward)
    )


def test_rewrite_into_existing_warehouse_reloads_source(
    spark, warehouse, source, empty
):
    assert queries.rewrite_stored_ledger(spark, empty, warehouse.root).count() == 0
    assert queries.rewrite_stored_ledger(spark, source, warehouse.root).count() == 4


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("write", "call"), [("append", 2), ("rewrite", 1)])
def test_merge_retry_does_not_lose_or_duplicate_rows(
    spark, warehouse, source, write, call
):
    with stopping(Warehouse, write, call, after=True), pytest.raises(
        SimulatedCrashError
    ):
        queries.merge_ledger_feed(spark, source, warehouse.root)
    merged_df = queries.merge_ledger_feed(spark, source, warehouse.root)
    assert sorted(
        merged_df.select("trans_id", "account_id", "balance", "origin").collect()
    ) == [
        (1, 2, 60, "updated"),
        (3, 3, 50, "extract"),
        (4, 4, 50, "extract"),
        (5, 3, 70, "inserted"),
    ]
    assert warehouse.read("feed_rejects").select("feed_id").collect() == [(4,)]


def test_merge_skips_stale_records_before_and_after_compaction(
    spark, warehouse, source, configure
):
    ledger = StoredLedger(warehouse)
    ledger.start_from(Bank.from_raw(spark, source).trans)
    configure({COMPACTION_SETTING: 0})
    first_batch = delivery(5, 9, make_entry(1, 1, "", 11)), delivery(
        6, 9, make_entry(8, 1, "", 8)
    )
    ledger.merge(make_feed_df(spark, *first_batch))
    configure({COMPACTION_SETTING: 10**9})
    ledger.merge(make_feed_df(spark, delivery(7, 9, make_entry(3, 1, "", None))))
    stale = [
        delivery(-trans_id, 9, make_entry(trans_id, 1, "", -1))
        for trans_id in (1, 3, 8)
    ]
    ledger.merge(make_feed_df(spark, *stale, delivery(8, 9, make_entry(8, 1, "", 88))))
    assert sorted(
        warehouse.read("ledger").select("trans_id", "balance", "origin").collect()
    ) == [
        (1, 11, "updated"),
        (3, None, "updated"),
        (4, 50, "extract"),
        (8, 88, "inserted"),
    ]


def test_late_arriving_record_turns_duplicate_into_new_version(
    spark, warehouse, source, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    history = LedgerHistory(warehouse)
    history.start_from(Bank.from_raw(spark, source).trans)
    duplicate_record = delivery(1, 9, make_entry(3, 3, "990101", 50))
    late_record = delivery(2, 5, make_entry(3, 3, "990101", 7))
    history.add(make_feed_df(spark, duplicate_record))
    history.add(make_feed_df(spark, late_record, duplicate_record))
    versions_df = history.read().selectExpr("version", "balance", "day(valid_to)")
    expected = [(1, 50, 5), (2, 7, 9), (3, 50, None)]
    assert sorted(versions_df.filter("trans_id = 3").collect()) == expected

    corrected_at = late_record[1]
    for offset_days, balance in (-1, 50), (0, 7), (3, 7), (4, 50):
        snapshot_df = history.as_of(str(corrected_at + timedelta(days=offset_days)))
        assert [
            row.balance for row in snapshot_df.filter("trans_id = 3").collect()
        ] == [balance]


def test_provisions_rerun_overwrites_only_target_month_partition(
    spark, warehouse, source
):
    for month in ("2000-01", "2000-11", "2000-01"):
        loan_loss_provisions(spark, source, warehouse.root, month)
    exposures_df = warehouse.read("provisions").groupBy("part").sum("exposure")
    assert sorted(exposures_df.collect()) == [(200001, 4 * 1200), (200011, 4 * 200)]


@pytest.mark.usefixtures("as_if_large")
def test_refresh_tracks_previous_account_after_post_merge_crash(
    spark, warehouse, source
):
    with stopping(StoredLedger, "merge", after=True), pytest.raises(
        SimulatedCrashError
    ):
        queries.refresh_loan_behaviour(spark, source, warehouse.root)
    stale_df = warehouse.read("stale_accounts")
    assert sorted(row.account_id for row in stale_df.collect()) == [1, 2, 3]

    def refresh():
        features_df = queries.refresh_loan_behaviour(spark, source, warehouse.root)
        return sorted(
            features_df.select("loan_id", "avgbal", "refresh_state").collect()
        )

    assert refresh() == [(102, 60, "new"), (103, 60, "changed"), (104, 50, "same")]
    assert refresh() == [(102, 60, "same"), (103, 60, "same"), (104, 50, "same")]
