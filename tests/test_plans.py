"""Tests for the physical plan properties that jobs depend on at scale."""

import re

import pytest

from creditloom import Bank, FeatureSet
from creditloom.features.history import get_loan_history
from creditloom.reports import queries as reports
from creditloom.schemas import KINDS
from tests.helpers import physical_plan


@pytest.fixture
def bank(spark, small_sample, configure):
    configure({"spark.sql.maxMetadataStringLength": 10_000})
    return Bank.from_raw(spark, small_sample)


def get_ledger_scans(df):
    return [
        line for line in physical_plan(df).splitlines() if "raw_trans.parquet" in line
    ]


@pytest.mark.parametrize("kind", KINDS)
def test_cleaning_has_no_shuffles_or_python_udfs(bank, kind):
    assert not re.search("Exchange|Python|Arrow", physical_plan(bank.table(kind)))


@pytest.mark.usefixtures("as_if_large")
def test_training_dataset_uses_one_pruned_ledger_scan_and_only_equi_joins(bank):
    training_df = FeatureSet(bank).training_dataset
    [scan] = get_ledger_scans(training_df)
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])
    assert scanned_columns == [
        "account_id",
        "trans_date",
        "operation",
        "amount",
        "balance",
    ]
    assert not re.search(
        "Cartesian|NestedLoop|Python|SinglePartition", physical_plan(training_df)
    )
    assert physical_plan(training_df).count("Exchange hashpartitioning") <= 38


def test_ledger_load_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys):
    (tmp_path / "trans.asc").write_text("header")
    Bank.from_extracts(spark, str(tmp_path)).trans.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, small_sample):
    plan = physical_plan(reports.top_overdrawn_accounts(spark, small_sample))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_loan_lookup_skips_files_of_other_accounts(bank, warehouse, configure):
    configure(
        {"spark.sql.adaptive.enabled": False, "spark.sql.files.maxRecordsPerFile": 500}
    )
    trans_df = warehouse.replace("trans", bank.trans.orderBy("account_id"))
    history_df = get_loan_history(trans_df, bank.loan, 5126)
    assert history_df.collect()
    ledger_scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert "trans_id" in ledger_scan.toString()
    assert (
        ledger_scan.metrics().apply("numOutputRows").value() <= 1000 < trans_df.count()
    )
