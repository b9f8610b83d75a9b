"""Test that every query with an SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from creditloom.catalog import entry_points
from creditloom.definitions import definition_sql, definitions
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import LARGE_DATA_SETTINGS

DEFINED_QUERIES = [name for name in entry_points() if name in definitions()]
EMPTY_INPUT_QUERIES = [
    "load_bank_database",
    "build_feature_tables",
    "key_integrity_report",
    "merge_ledger_feed",
    "stream_ledger_ingest",
    "stream_feed_lateness",
    "distance_to_default",
    "ledger_version_history",
    "loan_loss_provisions",
]
CASES = [
    *((name, "small_sample") for name in DEFINED_QUERIES),
    *((name, "awkward") for name in DEFINED_QUERIES),
    *((name, "empty") for name in EMPTY_INPUT_QUERIES),
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case. These small jobs mostly wait, so they run concurrently.

    The edge-case dataset (`awkward`) runs with settings that force the large-data code paths.
    """
    large_data_session = spark.newSession()
    for setting, value in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(setting, value)

    def run_query(name, session, source_dir):
        return entry_points()[name](session, source_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, data): pool.submit(
                run_query,
                name,
                large_data_session if data == "awkward" else spark,
                request.getfixturevalue(data),
            )
            for name, data in (item.callspec.params.values() for item in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_sql_definition(results, request, name, data):
    expected = run_sql(definition_sql(name), request.getfixturevalue(data))
    assert_same_rows(results[name, data].result(), expected)
