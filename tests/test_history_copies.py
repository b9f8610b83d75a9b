"""Test that jobs deduplicate transactions without collecting or shuffling the unique rows."""

from unittest.mock import patch

import pytest

from creditloom.catalog import entry_points
from creditloom.features.history import distinct_history_entries
from creditloom.storage.sizes import TASK_BYTES_SETTING
from tests.awkward_bank import write_tables
from tests.helpers import SimulatedCrashError
from tests.ledger_rows import make_entry, raw_loan
from tests.test_stored_history import count_shuffled_rows

NUM_TRANSACTIONS = 3000

JOBS = [
    "corrected_training_dataset",
    "default_model_backtest",
    "default_model_holdout",
    "default_model_selection",
    "default_rate_by_decile",
    "default_rate_by_segment",
    "default_scorecard_weights",
    "feature_stability_by_year",
    "score_running_loans",
    "default_score_reasons",
    "weight_of_evidence",
    "score_loan_offers",
    "payment_purpose_profile",
    "recent_behaviour_windows",
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write a synthetic ledger for 20 borrowers in which a few rows appear two or three times."""
    entries = [make_entry(i, i % 20, "991201", i) for i in range(NUM_TRANSACTIONS)]
    loans = [raw_loan(account_id, account_id, "000101") for account_id in range(20)]
    tables = {"raw_trans": entries + entries[::100] + entries[::200], "raw_loan": loans}
    return write_tables(tmp_path_factory.mktemp("copies"), tables)


@pytest.mark.parametrize("job", JOBS)
def test_history_deduplication_shuffles_only_duplicates(spark, configure, source, job):
    configure({TASK_BYTES_SETTING: 10_000, "spark.sql.adaptive.enabled": False})
    target = "creditloom.features.{}.distinct_history_entries"
    patcher = patch(target.format("behaviour"), side_effect=SimulatedCrashError)
    with patcher as mock, patch(target.format("activity"), mock), pytest.raises(
        SimulatedCrashError
    ):
        entry_points()[job](spark, source)
    history_df = distinct_history_entries(*mock.call_args.args)
    assert sorted(row.trans_id for row in history_df.collect()) == list(
        range(NUM_TRANSACTIONS)
    )
    assert count_shuffled_rows(history_df) < NUM_TRANSACTIONS / 10
