"""Test skew handling in loan history jobs when one account has a third of all transactions."""

from unittest.mock import patch

import pytest

from creditloom.catalog import entry_points
from creditloom.operators.skew import salted_join
from tests.awkward_bank import write_tables
from tests.helpers import SimulatedCrashError
from tests.ledger_rows import make_entry, raw_loan
from tests.test_skew import get_max_partition_fraction

JOBS = [
    "standing_order_burden",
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
    "refresh_loan_behaviour",
    "recent_behaviour_windows",
    "fill_null_ratios",
    "monthly_solvency_ratios",
]

# The loans table is below the broadcast threshold at planning time but exceeds it at runtime.
UNDERESTIMATED_LOANS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write a synthetic ledger for 200 borrowers, with every third transaction on account 0."""
    entries = [make_entry(i, i % 200 if i % 3 else 0, "990101", i) for i in range(3000)]
    loans = [raw_loan(account_id, account_id, "000101") for account_id in range(200)]
    return write_tables(
        tmp_path_factory.mktemp("heavy"), {"raw_trans": entries, "raw_loan": loans}
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", JOBS)
def test_history_join_avoids_skew_when_loans_table_is_underestimated(
    spark, configure, source, job
):
    configure(UNDERESTIMATED_LOANS_CONF)
    patcher = patch(
        "creditloom.operators.point_in_time.salted_join",
        side_effect=SimulatedCrashError,
    )
    with patcher as mock_join, pytest.raises(SimulatedCrashError):
        entry_points()[job](spark, source)
    history_df = salted_join(
        *mock_join.call_args.args, **mock_join.call_args.kwargs
    ).distinct()
    assert get_max_partition_fraction(history_df) < 0.2
