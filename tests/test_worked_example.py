"""Test features against hand-calculated values for four synthetic loans, including known quirks."""

from decimal import Decimal

import pytest

from creditloom import Bank, FeatureSet
from creditloom.features.training import corrected_training_dataset
from creditloom.quality.loans import training_set_attrition
from creditloom.reports.overdrafts import negative_balance_report
from tests.helpers import row_counts, table

TABLES = {
    "district": (
        "district_id long, a10 decimal(12,2), a11 int, a12 decimal(12,2), a13 decimal(12,2),"
        " a14 int",
        """
        1,100.00,12000,0.30,0.50,167
        2,45.50,16000,,7.00,108
        3,60.00,9000,2.00,3.00,120
        """,
    ),
    "account": (
        "account_id long, district_id long, date date",
        """
        1,1,1995-01-01
        2,2,1996-01-01
        3,1,1996-06-01
        4,2,1995-03-01
        """,
    ),
    "client": (
        "client_id long, gender string, birth_date date, district_id long",
        """
        11,f,1971-12-13,1
        12,m,1945-02-04,1
        13,m,1980-01-15,2
        14,f,1930-05-05,1
        15,m,1960-07-07,3
        """,
    ),
    "disp": (
        "disp_id long, client_id long, account_id long, type string",
        """
        21,11,1,OWNER
        22,12,1,DISPONENT
        23,13,2,OWNER
        24,14,3,OWNER
        25,15,4,OWNER
        """,
    ),
    "card": (
        "card_id long, disp_id long, issued date",
        """
        31,21,1995-06-01
        32,22,1995-07-01
        33,23,1997-01-01
        """,
    ),
    "loan": (
        "loan_id long, account_id long, date date, duration int, payments decimal(12,2),"
        " status string",
        """
        101,1,1996-01-01,12,2000.00,A
        102,2,1997-01-01,24,1000.00,D
        103,3,1996-07-01,36,4000.00,C
        104,4,1996-03-01,12,3000.00,B
        """,
    ),
    "trans": (
        "trans_id long, account_id long, date date, type string, operation string, amount long,"
        " balance long, k_symbol string",
        """
        1,1,1995-01-01,deposit,cashdeposit,1000,1000,
        2,1,1995-01-20,withdrawal,cashwithdrawal,400,600,
        3,1,1995-02-05,deposit,transferin,5000,5600,pension
        4,1,1995-02-20,withdrawal,transferout,1600,4000,household
        5,1,1996-01-01,deposit,cashdeposit,9000,13000,
        6,2,1996-01-01,deposit,cashdeposit,300,300,
        7,2,1996-02-10,cashwithdrawal,cashwithdrawal,500,-200,
        8,2,1996-02-29,withdrawal,cashwithdrawal,15,-215,sanctionint
        9,3,1996-08-01,deposit,cashdeposit,700,700,
        10,4,1995-03-01,deposit,,50,50,interest
        """,
    ),
}

EXPECTED_LOAN_101_ROW = (
    "0,12,2000,2800,600,5600,1.4,1,400,1,1000,1,5000,1,1600,4,0,"
    "1,4,365,f,25,3,0.25,100,12000,0.4,0.167"
)
EXPECTED_LOAN_102_ROW = (
    "1,24,1000,-38.3333,-215,300,-0.03833333,2,257.5,1,300,0,,0,,3,1,"
    "0,1,366,m,17,1,0.13,45.5,16000,,0.108"
)


def make_bank(spark, **extra_rows):
    def load_table(table_name):
        schema, csv_text = TABLES[table_name]
        return table(spark, schema, csv_text + extra_rows.get(table_name, "").strip())

    return Bank(load_table)


def assert_matches_expected_training_set(training_df):
    csv_text = "\n".join(
        [EXPECTED_LOAN_101_ROW, EXPECTED_LOAN_101_ROW, EXPECTED_LOAN_102_ROW]
    )
    expected_df = table(training_df.sparkSession, training_df.schema.toDDL(), csv_text)
    assert row_counts(training_df) == row_counts(expected_df)


@pytest.fixture(scope="module")
def features(spark):
    return FeatureSet(make_bank(spark))


def test_excludes_cards_and_transactions_on_loan_date(features):
    assert sorted(features.cards_before_loan.collect()) == [(31, 101, 1), (32, 101, 1)]
    transactions = features.transactions_before_loan.collect()
    assert sorted(row.trans_id for row in transactions) == [1, 2, 3, 4, 6, 7, 8, 10]


def test_negative_balance_report_sorts_by_count_desc_and_keeps_zero_counts(features):
    first, *others = negative_balance_report(
        features.bank.trans, features.bank.loan
    ).collect()
    assert first == (102, 1996, 2, 2)
    assert [row.negc for row in others] == [0, 0, 0, 0]


def test_debt_service_ratio_rounds_half_up(features):
    ratios_df = features.district_debt_service.select("district_id", "gds")
    assert dict(ratios_df.collect()) == {1: Decimal("0.25"), 2: Decimal("0.13")}


def test_solvency_ratios_weight_months_equally(features):
    assert sorted(features.monthly_solvency_ratios.collect()) == [
        (101, 12, 0, Decimal("1.40"), Decimal("0.83"), Decimal("3.00"), 0),
        (102, 24, 1, Decimal("0.05"), Decimal("-0.17"), Decimal("1.17"), 1),
        (104, 12, 1, Decimal("0.02"), None, None, 0),
    ]


def test_training_set_repeats_loan_row_per_prior_card(features):
    assert_matches_expected_training_set(features.training_dataset)


def test_records_on_or_after_loan_date_do_not_leak_into_features(spark):
    later_transactions = (
        "11,1,1996-01-01,deposit,transferin,7,-7,\n12,2,2001-05-05,deposit,,9,9,"
    )
    bank = make_bank(
        spark, trans=later_transactions, card="34,21,1996-01-01\n35,23,1998-01-01"
    )
    assert_matches_expected_training_set(FeatureSet(bank).training_dataset)


def test_attrition_reports_inclusion_or_exclusion_reason_per_loan(features):
    assert sorted(training_set_attrition(features).collect()) == [
        (101, 0, "included", 2),
        (102, 1, "included", 1),
        (103, 0, "no_history", 0),
        (104, 1, "no_district_ratio", 0),
    ]


def test_corrected_training_set_counts_ignore_duplicate_records(spark):
    duplicate_rows = {
        name: csv_text for name, (_, csv_text) in TABLES.items() if name != "district"
    }
    bank_with_duplicates = make_bank(spark, **duplicate_rows)
    corrected_df = corrected_training_dataset(bank_with_duplicates).select(
        "loan_id", "num_cashwd", "sact_int_count", "ccflag", "acholders", "aplicant_age"
    )
    assert sorted(corrected_df.collect()) == [
        (101, 1, 0, 1, 2, 24),
        (102, 2, 1, 0, 1, 16),
    ]
