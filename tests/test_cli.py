"""Test the CLI using the shared test Spark session."""

import pytest

from creditloom.catalog import entry_points
from creditloom.cleaning.bank import Bank
from creditloom.cli import main
from creditloom.definitions import definition_sql
from creditloom.sources.archive import restore_extracts
from creditloom.sources.tables import read_table
from creditloom.streaming.jobs import STREAMS
from tests.comparison import assert_same_rows, run_sql


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(entry_points())
    assert all(line.endswith(".") for line in lines)


def test_run_passes_parameters_and_writes_result(spark, awkward, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--source", awkward, "--set", "places=2", "--output", output_path]
    main(["run", "top_overdrawn_accounts", *options])
    assert {row.place for row in spark.read.parquet(output_path).collect()} == {1, 2}


def test_run_rejects_unknown_parameter(awkward):
    with pytest.raises(SystemExit, match="no parameter loan; it has"):
        main(["run", "loan_history_lookup", "--source", awkward, "--set", "loan=1"])


def test_load_and_features_publish_training_set_for_sql(spark, small_sample, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path / "new" / "bank")]
    main(["load", "--extracts", restore_extracts(spark, small_sample), *warehouse_args])
    main(["features", *warehouse_args, "--database", "bank"])
    expected = run_sql(definition_sql("extracts_to_training_set"), small_sample)
    assert_same_rows(spark.sql("SELECT * FROM bank.mldataset_1").toArrow(), expected)


def test_follow_checks_incoming_transactions_against_stored_loans(
    spark, awkward, warehouse, tmp_path
):
    inbox = str(tmp_path / "inbox")
    read_table(spark, awkward, "raw_trans").write.parquet(inbox)
    warehouse.replace("loan", Bank.from_raw(spark, awkward).loan)
    main(["follow", "alerts", "--inbox", inbox, "--warehouse", warehouse.root])
    expected = run_sql(definition_sql("stream_overdraft_alerts"), awkward)
    assert_same_rows(STREAMS["alerts"].result(warehouse).toArrow(), expected)
