"""Tests for streaming queries under failures, restarts and out-of-order input."""

import os
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creditloom import Bank, Warehouse
from creditloom.cleaning.tables import clean_loan
from creditloom.concurrency import run_concurrently
from creditloom.definitions import definition_sql
from creditloom.operators.frames import literal_frame
from creditloom.schemas import source_schema
from creditloom.sources.tables import table_path
from creditloom.streaming import accounts, ledger, queries
from creditloom.streaming.batches import BATCH_ID_COLUMN
from creditloom.streaming.inbox import read_inbox, replay
from creditloom.streaming.jobs import STREAMS
from tests.awkward_bank import write_tables
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import stopping
from tests.ledger_rows import delivery, make_entry, raw_loan

# For each query: its stream, then the method name and call number of its second micro-batch's last write.
QUERIES = {
    "stream_ledger_ingest": (STREAMS["ingest"], "append", 2),
    "stream_feed_upsert": (STREAMS["upsert"], "append", 4),
    "stream_feed_lateness": (STREAMS["lateness"], "rewrite", 2),
    "stream_account_balances": (STREAMS["balances"], "append", 2),
    "stream_overdraft_alerts": (STREAMS["alerts"], "append", 2),
    "stream_loan_behaviour": (STREAMS["behaviour"], "append", 2),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file to the inbox and returns the inbox as a streaming DataFrame."""

    def add_file(table_name, *rows):
        inbox = str(tmp_path / "inbox")
        literal_frame(spark, rows, source_schema(table_name)).coalesce(1).write.parquet(
            inbox, "append"
        )
        return read_inbox(spark, inbox, table_name, files_per_batch=1)

    return add_file


@pytest.mark.usefixtures("as_if_large")
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, awkward, tmp_path
):
    def crash_and_restart(name):
        stream, write_method, call_number = QUERIES[name]
        warehouse = Warehouse(spark, str(tmp_path / name))
        bank = Bank.from_raw(spark, awkward)
        stream_df = replay(awkward, stream.reads, warehouse)
        with stopping(warehouse, write_method, call_number, after=True), pytest.raises(
            StreamingQueryException
        ):
            stream.start(stream_df, bank, warehouse, None).awaitTermination()
        [commits_dir] = Path(warehouse.root).glob("_progress/*/commits")
        assert [path.name for path in commits_dir.glob("[0-9]*")] == ["0"]

        result_df = getattr(queries, name)(spark, awkward, warehouse.root)
        assert len(list(commits_dir.glob("[0-9]*"))) == 3
        assert_same_rows(result_df.toArrow(), run_sql(definition_sql(name), awkward))

    run_concurrently(spark, crash_and_restart, QUERIES)


def test_restart_detects_new_source_file_regardless_of_initial_file_count(
    spark, tmp_path_factory
):
    entries = [make_entry(key, key % 4, f"00{key + 1:02}01", -key) for key in range(12)]
    tables = {
        "raw_loan": [
            raw_loan(account_id, account_id, "000615") for account_id in range(4)
        ],
        "raw_trans": entries,
        "trans_feed": [
            delivery(key, key + 1, make_entry(key * 2, 9, "", 1)) for key in range(12)
        ],
    }
    cases = [
        (*case, tmp_path_factory.mktemp("source"))
        for case in product(QUERIES, (1, 2, 3))
    ]

    def run_twice(case):
        name, num_files, case_dir = case
        source = write_tables(case_dir, tables)
        target = str(case_dir / "warehouse")
        expected = run_sql(definition_sql(name), source)
        input_path = Path(table_path(source, QUERIES[name][0].reads))
        rows = pq.read_table(input_path)
        input_path.unlink()
        input_path.mkdir()
        for i in range(num_files):
            pq.write_table(rows[i : i + 1], input_path / f"{i}.parquet")
        getattr(queries, name)(spark, source, target)
        pq.write_table(rows[num_files:], input_path / "old_but_new.parquet")
        os.utime(input_path / "old_but_new.parquet", (10**9, 10**9))
        assert_same_rows(
            getattr(queries, name)(spark, source, target).toArrow(), expected
        )

    run_concurrently(spark, run_twice, cases)


def test_ingest_drops_late_duplicates_and_stores_rejects(warehouse, deliver):
    stream_df = deliver(
        "raw_trans", make_entry(1, 1, "010101", 5), make_entry(2, None, "010101", 5)
    )
    ledger.ingest_entries(stream_df, warehouse).awaitTermination()
    late_entries = [
        make_entry(1, 1, "010101", 5),
        make_entry(3, 1, "700101", 5),
        make_entry(4, 1, "990229", 5),
    ]
    ledger.ingest_entries(
        deliver("raw_trans", *late_entries), warehouse
    ).awaitTermination()
    assert sorted(
        row.trans_id for row in warehouse.read(ledger.INGESTED_TABLE).collect()
    ) == [1, 3]
    assert sorted(
        row.trans_id for row in warehouse.read(ledger.REJECTS_TABLE).collect()
    ) == [2, 4]


def test_running_stream_keeps_latest_balance_by_event_time(warehouse, deliver):
    stream_df = deliver("raw_trans", make_entry(5, 1, "010301", 30))
    query = accounts.track_balances(stream_df, warehouse, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        deliver(
            "raw_trans",
            make_entry(9, 1, "970101", -7),
            make_entry(6, 1, "010302", None),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    balances_df = warehouse.read(accounts.BALANCES_TABLE).drop("part")
    assert balances_df.collect() == [(1, 5, date(2001, 3, 1), 30, -7, date(1997, 1, 1))]


def test_overdraft_alert_is_emitted_by_first_matching_batch(spark, warehouse, deliver):
    raw_df = literal_frame(
        spark, [raw_loan(7, 1, "010115", months=2)], source_schema("raw_loan")
    )
    loan_df = clean_loan(raw_df)

    def ingest_and_get_alert_months(*days):
        stream_df = deliver("raw_trans", *(make_entry(1, 1, day, -1) for day in days))
        accounts.raise_overdraft_alerts(
            stream_df, loan_df, warehouse
        ).awaitTermination()
        return sorted(
            row.month_start.month
            for row in warehouse.read(accounts.ALERTS_TABLE).collect()
        )

    assert ingest_and_get_alert_months("010114", "010331", "010401") == [3]
    assert ingest_and_get_alert_months("010115", "010301") == [1, 3]


def test_feed_monitor_counts_each_record_once_across_restarts(
    warehouse, deliver, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    on_time_record = delivery(1, 9, make_entry(1, 1, "020106", 0))
    ledger.monitor_feed(
        deliver("trans_feed", on_time_record), warehouse
    ).awaitTermination()
    late_entry = make_entry(None, 1, "020105", 0)
    undated_entry = make_entry(3, 1, "", 0)
    second_batch = [
        on_time_record,
        delivery(2, 9, late_entry),
        delivery(3, 2, undated_entry),
    ]
    feed_df = deliver("trans_feed", *second_batch)
    with stopping(Warehouse, "append", after=True), pytest.raises(
        StreamingQueryException
    ):
        ledger.monitor_feed(feed_df, warehouse).awaitTermination()
    ledger.monitor_feed(feed_df, warehouse).awaitTermination()
    assert sorted(
        warehouse.read(ledger.LATENESS_TABLE).drop(BATCH_ID_COLUMN).collect()
    ) == [
        (date(2002, 1, 2), 1, 1, 0, None, 10),
        (date(2002, 1, 9), 2, 1, 1, 4, 20),
    ]
