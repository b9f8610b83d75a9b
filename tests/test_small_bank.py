"""Query tests on a synthetic bank dataset small enough to calculate every result by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from creditloom.catalog import entry_points
from creditloom.concurrency import run_concurrently
from tests.awkward_bank import write_tables

NO_PAYEE = ('""', '""')
LANDLORD = ('"AB"', '"007"')


def district(district_id, region, urban_ratio, salary, un95, un96, self_employed):
    measures = urban_ratio, salary, un95, un96, self_employed
    return district_id, '"Town"', f'"{region}"', *["1"] * 6, *measures, "1", "1"


def make_transaction(
    trans_id, account_id, trans_date, codes, amount, balance, payee=NO_PAYEE
):
    trans_type, operation, symbol = (
        None if code == "null" else f'"{code}"' for code in codes.split("/")
    )
    amounts = Decimal(amount), Decimal(balance)
    return (
        trans_id,
        account_id,
        trans_date,
        trans_type,
        operation,
        *amounts,
        symbol,
        *payee,
    )


PENSION_TRANSACTION = make_transaction(
    1, 1, "991201", "PRIJEM/VKLAD/DUCHOD", "1000", "1000"
)
CORRECTED_PENSION_TRANSACTION = make_transaction(
    1, 1, "991201", "PRIJEM/VKLAD/DUCHOD", "900", "900"
)
TABLES = {
    "raw_district": [
        district(1, "North", "80", "1000", "2", "?", "100"),
        district(2, "South", "20", "500", "4", "6", "50"),
    ],
    "raw_account": [
        (1, 1, "POPLATEK MESICNE", "990101"),
        (2, 1, "POPLATEK MESICNE", "990101"),
        (3, 2, "POPLATEK TYDNE", "000601"),
        (4, 9, None, "990101"),
    ],
    "raw_client": [(1, "705315", 1), (2, "500101", 2), (3, "junk", None)],
    "raw_disp": [
        (1, 1, 1, '"OWNER"'),
        (2, 1, 2, '"OWNER"'),
        (3, 2, 3, '"OWNER"'),
        (4, 2, 1, '"DISPONENT"'),
    ],
    "raw_card": [(1, 4, "gold", "991231")],
    "raw_order": [
        (1, 1, '"AB"', '"0007"', Decimal("1099.50"), '"SIPO"'),
        (2, 1, '"CD"', '"9"', Decimal(300), '"LEASING"'),
        (3, 2, '"AB"', '"7"', Decimal(10), '"SIPO čas"'),
    ],
    "raw_loan": [
        (11, 1, "000115", 400, 4, Decimal(100), '"B"'),
        (12, 2, "000320", 600, 3, Decimal(200), '"A"'),
        (13, 3, "000501", 999, 2, Decimal(50), '"X"'),
        (14, 99, "", 0, 0, None, '"D"'),
    ],
    "raw_trans": [
        PENSION_TRANSACTION,
        make_transaction(
            2, 1, "991216", "VYDAJ/PREVOD NA UCET/SIPO", "1100", "-100", LANDLORD
        ),
        make_transaction(3, 1, "000105", "VYDAJ//SANKC. UROK", "10", "-110"),
        make_transaction(4, 1, "000110", "PRIJEM/VKLAD/", "510", "400"),
        make_transaction(5, 1, "000115", "PRIJEM/VKLAD/", "1000", "1400"),
        make_transaction(6, 1, "000212", "VYDAJ/XYZ/UVER", "100", "1299.50"),
        make_transaction(
            7, 1, "000416", "VYDAJ/PREVOD NA UCET/SIPO", "1100", "199.50", LANDLORD
        ),
        *[make_transaction(8, 2, "000310", "VYBER/VYBER/", "50", "-50")] * 2,
        make_transaction(9, 2, "000610", "VYDAJ/null/UVER", "200", "-250"),
    ],
    "trans_feed": [
        (feed_id, datetime(2002, 1, day), *record)
        for feed_id, day, record in [
            (1, 1, PENSION_TRANSACTION),
            (3, 2, CORRECTED_PENSION_TRANSACTION),
            (2, 3, PENSION_TRANSACTION),
        ]
    ],
    "extract_lines": [
        ("cards", line_number, "card", line)
        for line_number, line in enumerate(
            ["x", '1;2;"a;b";3', "1;?", "", "1e3; 2 ;;;;"], start=1
        )
    ],
}

# For each query: a header of columns to compare, then one line per expected row. A dash means null.
EXPECTED = {
    "loan_overview": """c_id account_id loan_id amt status card_id
        1, 1, 11, 400, B, 1
        2, 1, 11, 400, B, 1
        1, 2, 12, 600, A, -
        2, 3, 13, 999, X, -
        -, -, 14, 0, D, -""",
    "client_demographics": """client_id gender birth_date urbanratio avgsal un95 un96 selfemprate
        1, f, 1970-03-15, 80, 1000, 2, 0, 0.1
        2, m, 1950-01-01, 20, 500, 4, 6, 0.05
        3, m, -, -, -, -, -, -""",
    "fill_null_ratios": """loan_id loanpmtcovratio solvencyratio dpwdratio filled_count
        11, 2.98, 0.85, 1.36, 0
        12, -0.25, -0.2, 1.36, 1""",
    "balance_at_loan_date": """loan_id trans_id entry_date balance idle_days
        11, 4, 2000-01-10, 400, 5
        12, 8, 2000-03-10, -50, 10
        13, -, -, -, -
        14, -, -, -, -""",
    "time_weighted_balance": """loan_id period_days avg_daily_balance days_negative
        11, 45, 321.111, 25
        12, 10, -50, 10""",
    "recent_behaviour_windows": """loan_id window_days entries penalty_entries inflow avg_balance
        11, 30, 3, 1, 510, 63.3333
        11, 90, 4, 1, 1510, 297.5
        12, 30, 1, 0, 0, -50
        12, 90, 1, 0, 0, -50
        13, 30, 0, 0, 0, -
        13, 90, 0, 0, 0, -""",
    "payment_purpose_profile": """loan_id num_pension sum_household num_loanpmt num_none sum_none
        11, 1, 1100, 0, 1, 510
        12, 0, 0, 0, 1, 50""",
    "standing_order_burden": """loan_id order_count order_total credit_total monthly_income burden
        11, 2, 1399.5, 300, 755, 1.85364
        12, 1, 10, 0, 0, -
        13, 0, 0, 0, -, -
        14, 0, 0, 0, -, -""",
    "point_in_time_debt_service": """loan_id district_id earlier_loans gds
        11, 1, 0, -
        12, 1, 1, 0.1
        13, 2, 0, -""",
    "applicant_prior_loans": """loan_id prior_loans open_loans open_payments days_since_last
        11, 0, 0, 0, -
        12, 1, 1, 100, 65
        13, 0, 0, 0, -""",
    "extract_load_warnings": """line_no missing_fields surplus_fields bad_numbers
        3, 2, 0, 1
        5, 0, 2, 0""",
    "code_translation_audit": """raw_value clean_value listed row_count
        "PRIJEM", deposit, True, 3
        "VYDAJ", withdrawal, False, 5
        "VYBER", cashwithdrawal, True, 2""",
    "entries_without_operation": """trans_id k_symbol raw_operation reason
        3, sanctionint, "", blank
        6, loanpmt, "XYZ", unknown
        9, loanpmt, -, missing""",
    "key_integrity_report": """table_name column_name row_count null_rows orphan_rows orphan_keys
        account, district_id, 4, 0, 1, 1
        client, district_id, 3, 1, 0, 0
        disp, client_id, 4, 0, 0, 0
        disp, account_id, 4, 0, 0, 0
        card, disp_id, 1, 0, 0, 0
        order, account_id, 3, 0, 0, 0
        loan, account_id, 4, 0, 1, 1
        trans, account_id, 10, 0, 0, 0""",
    "repeated_records": """table_name record_id copies
        trans, 8, 2""",
    "ledger_balance_breaks": """trans_id previous_trans_id balance expected_balance difference
        6, 5, 1299.5, 1300, -0.5""",
    "loan_record_violations": """loan_id violation
        13, before_opening
        13, amount_mismatch
        13, unknown_status
        14, unknown_account
        14, no_date
        14, bad_terms""",
    "household_orders": """order_id account_id bank_to account_to amount k_symbol
        1, 1, AB, 7, 1099.5, household""",
    "order_symbol_inspection": """order_id symbol_tail symbol_bytes
        1, , 9
        2, , 7
        3,  čas, 14""",
    "distinct_payment_symbols": """table_name k_symbol
        trans, pension
        trans, household
        trans, sanctionint
        trans, loanpmt
        trans, -
        trxb4loan, pension
        trxb4loan, household
        trxb4loan, sanctionint
        trxb4loan, -""",
    "transfers_out_before_loan": """trans_id loan_id ldate dur status negbalflag
        2, 11, 2000-01-15, 0.3333, 1, 1""",
    "overdraft_episodes": """first_trans_id end_date days_overdrawn entries lowest_balance
        2, 2000-01-10, 25, 2, -110
        8, -, -, 2, -250""",
    "top_overdrawn_accounts": """district_id place account_id lowest_balance negative_entries
        1, 1, 2, -250, 2
        1, 2, 1, -110, 2""",
    "monthly_account_cashflow": """month_start entries inflow outflow closing_balance lowest_balance
        1999-12-01, 2, 1000, 1100, -100, -100
        2000-01-01, 3, 1510, 10, 1400, -110
        2000-02-01, 1, 0, 100, 1300, 1300
        2000-03-01, 0, 0, 0, 1300, -
        2000-04-01, 1, 0, 1100, 200, 200""",
    "standing_order_execution": """order_id executions months_paid first_date months_missed
        1, 2, 2, 1999-12-16, 3
        2, 0, 0, -, -
        3, 0, 0, -, -""",
    "loan_arrears_by_month": """account_id month_start due paid arrears
        1, 2000-02-01, 100, 100, 0
        1, 2000-03-01, 100, 0, 100
        1, 2000-04-01, 100, 0, 200
        1, 2000-05-01, 100, 0, 300
        2, 2000-04-01, 200, 0, 200
        2, 2000-05-01, 200, 0, 400
        2, 2000-06-01, 200, 200, 400
        3, 2000-06-01, 50, 0, 50""",
    "arrears_roll_rates": """from_stage to_stage moves share
        0, 1, 1, 1
        1, 2, 2, 1
        2, 2, 1, 0.5
        2, 3, 1, 0.5""",
    "arrears_vintage_curves": """vintage months_on_book accounts ever_behind share
        2000, 1, 3, 0, 0
        2000, 2, 2, 0, 0
        2000, 3, 2, 0, 0
        2000, 4, 1, 1, 1""",
    "regional_loan_book": """depth region district_id loans bad_loans amount bad_amount default_rate
        0, -, -, 4, 2, 1999, 400, 0.5
        2, North, 1, 2, 1, 1000, 400, 0.5
        2, South, 2, 1, 0, 999, 0, 0
        2, -, -, 1, 1, 0, 0, 1""",
    "default_rate_by_segment": """left_out gender agebracket ccflag negbalcount loans default_rate
        0, f, 3, 1, 1, 1, 1
        0, f, 3, 0, 1, 1, 0
        7, f, -, -, -, 2, 0.5
        15, -, -, -, -, 2, 0.5""",
    "feature_correlations": """column_b pair_count correlation
        dur, 2, 1
        loanpmt, 2, -1
        avg_cashwd, 1, -
        negbalcount, 2, -""",
    "birth_number_inspection": """birth_number as_plain_date gender birth_date
        705315, -, f, 1970-03-15
        500101, 2050-01-01, m, 1950-01-01
        junk, -, m, -""",
    "district_unemployment": """district_id un95 un96 junk_rates residents
        1, 2, 0, 1, 1
        2, 4, 6, 0, 1""",
    "distance_to_default": """account_id hops source_account_id
        1, 0, 1
        2, 1, 1
        3, 1, 1
        4, -, -""",
    "publish_validated_bank": """table_name outcome row_count id_total
        account, unknown_reference, 1, 4
        client, null_reference, 1, 3
        loan, no_date, 1, 14
        trans, repeat, 1, 8""",
    "ledger_version_history": """version amount feed_id valid_from valid_to
        1, 1000, -, -, 2002-01-02 00:00:00
        2, 900, 3, 2002-01-02 00:00:00, 2002-01-03 00:00:00
        3, 1000, 2, 2002-01-03 00:00:00, -""",
    "early_warning_dataset": """month_start stage inflow outflow overdrawn_months lowest_balance
        2000-02-01, 0, 2510, 1210, 2, -110
        2000-03-01, 1, 1510, 110, 1, -110
        2000-04-01, 2, 0, 1200, 0, 200""",
    "loan_loss_provisions": """account_id stage exposure probability provision
        1, 3, 300, 1, 300
        2, 2, 400, 0.999756, 399.902
        3, 1, 50, 0.999512, 49.9756""",
}
# Filters that select the rows to compare for queries whose full output is too long to list.
ROW_FILTERS = {
    "recent_behaviour_windows": "window_days <= 90",
    "code_translation_audit": "code_column = 'trans.type'",
    "monthly_account_cashflow": "account_id = 1",
    "regional_loan_book": "depth IN (0, 2)",
    "default_rate_by_segment": "left_out IN (0, 7, 15)",
    "feature_correlations": (
        "column_a = 'status' AND column_b IN ('dur', 'loanpmt', 'avg_cashwd', 'negbalcount')"
    ),
    "publish_validated_bank": "outcome != 'published'",
    "ledger_version_history": "trans_id = 1",
    "early_warning_dataset": "account_id = 1",
}


def written(value):
    if isinstance(value, float | Decimal):
        return f"{float(value):g}"
    return "-" if value is None else str(value)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source = write_tables(tmp_path_factory.mktemp("small_bank"), TABLES)

    def run_query(name):
        df = entry_points()[name](spark, source).filter(ROW_FILTERS.get(name, "true"))
        return df.select(EXPECTED[name].splitlines()[0].split()).collect()

    return dict(
        zip(EXPECTED, run_concurrently(spark, run_query, EXPECTED), strict=True)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    actual_lines = [", ".join(map(written, row)) for row in results[name]]
    assert sorted(actual_lines) == sorted(
        line.strip() for line in EXPECTED[name].splitlines()[1:]
    )
