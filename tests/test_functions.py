"""Test column expressions against hand-computed values or exact Python arithmetic.

The birth numbers, account numbers and malformed strings are synthetic.
"""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from creditloom.cleaning import codes
from creditloom.functions import banking, dates, numbers, text
from creditloom.operators.frames import literal_frame
from tests.helpers import evaluate, table


def test_compact_date_parses_only_valid_dates_from_1970_to_2069(spark):
    df = spark.range(1_000_000).select(F.lpad("id", 6, "0").alias("text"))
    parsed_df = df.select(
        "text", dates.compact_date(F.col("text")).alias("day")
    ).dropna()
    days = map(
        date.fromordinal,
        range(date(1970, 1, 1).toordinal(), date(2070, 1, 1).toordinal()),
    )
    assert dict(parsed_df.collect()) == {f"{day:%y%m%d}": day for day in days}


def test_compact_date_requires_six_ascii_digits(spark):
    invalid = [
        None,
        "",
        "93011",
        "9301011",
        " 30101",
        "+30101",
        "930101\n",
        "93-1-1",
        "９３０１０１",
    ]
    assert evaluate(spark, dates.compact_date, invalid) == dict.fromkeys(invalid)


def test_parses_gender_and_date_from_birth_number(spark):
    expected = {
        "716213": ("f", date(1971, 12, 13)),
        "450204/123": ("m", date(1945, 2, 4)),
        "055101": ("f", date(1905, 1, 1)),
        "000229": ("m", None),
        "701301": ("f", None),
        "705001": ("f", None),
        "xx62": ("f", None),
        "716x13": ("m", None),
        None: ("m", None),
    }

    def parse_birth_number(birth_number):
        gender = dates.gender_from_birth_number(birth_number)
        return F.struct(gender, dates.date_from_birth_number(birth_number))

    assert evaluate(spark, parse_birth_number, expected) == expected


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(spark):
    expected = {
        date(1999, 2, 28): 18,
        date(1999, 3, 1): 19,
        date(2000, 2, 29): 20,
        None: None,
    }
    dob = F.lit(date(1980, 2, 29))
    assert (
        evaluate(spark, lambda day: dates.completed_age(day, dob), expected, "date")
        == expected
    )


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "bigint",
            {"700.50": 701, "-700.50": -701, "-0.40": 0, "?": 0, "12abc": 0, "": None},
        ),
        (
            "bigint",
            {"1.5e2": 150, "+.5": 1, "7.": 7, ".": 0, "0e99": 0, "1e-999999999": 0},
        ),
        (
            "bigint",
            {
                f"{2**63 - 1}.4": 2**63 - 1,
                f"{2**63 - 1}.5": None,
                "1e99999999999": None,
            },
        ),
        (
            "bigint",
            {
                "0.4" + "9" * 60: 0,
                "0" * 60 + "12": 12,
                "NaN": 0,
                "Infinity": 0,
                None: None,
            },
        ),
        ("int", {"2147483647": 2**31 - 1, "2147483648": None}),
        ("decimal(12,2)", {"3.125": Decimal("3.13"), "9999999999.995": None, "n/a": 0}),
    ],
)
def test_parse_number(spark, data_type, expected):
    assert (
        evaluate(spark, lambda raw: numbers.parse_number(raw, data_type), expected)
        == expected
    )


@pytest.mark.parametrize("scale", [2, 4, 8])
def test_rounded_ratio_avoids_double_rounding_near_midpoints(spark, scale):
    rng = random.Random(scale)
    fractions = [(1, 8), (-1, 8), (0, 5)]
    for digits in range(1, 19):
        factor = rng.randrange(10**digits // 2, 10**digits)
        midpoint = (2 * rng.randrange(1000) + 1) * factor
        numerators = [
            sign * midpoint + offset for sign in (1, -1) for offset in (-1, 0, 1)
        ]
        fractions += [(numer, 2 * factor * 10**scale) for numer in numerators]
    pairs = [(Decimal(numer), Decimal(denom)) for numer, denom in fractions]
    df = literal_frame(
        spark, pairs, "top decimal(38,0), bottom decimal(38,0)"
    ).repartition(1)
    ratio = numbers.rounded_ratio(F.col("top"), F.col("bottom"), 30, scale)
    for numer, denom, result in df.select("*", ratio).collect():
        unscaled = math.floor(
            abs(Fraction(numer) / Fraction(denom)) * 10**scale + Fraction(1, 2)
        )
        assert result == Decimal(unscaled).scaleb(-scale).copy_sign(numer)


def test_ratios_are_null_for_a_zero_denominator(spark):
    def compute_ratios(denom):
        numer = F.lit(1)
        return F.array(
            numbers.rounded_ratio(numer, denom, 14, 2), numbers.ratio(numer, denom)
        )

    expected = {0: [None, None], None: [None, None], 8: [0.13, 0.125]}
    assert evaluate(spark, compute_ratios, expected, "int") == expected


def test_wide_sum_is_exact_beyond_bigint_range(spark):
    values = [2**63 - 1] * 5 + [-(2**63), -1, 12345]
    df = literal_frame(spark, [(value,) for value in [*values, None]], "value bigint")
    assert df.select(numbers.wide_sum(F.col("value"))).first()[0] == sum(values)


def test_age_bracket_bounds_are_inclusive(spark):
    expected = {
        -1: 1,
        17: 1,
        18: 2,
        24: 2,
        25: 3,
        34: 3,
        35: 4,
        54: 5,
        64: 6,
        65: 7,
        None: None,
    }
    assert evaluate(spark, banking.age_bracket, expected, "int") == expected


def test_account_number_strips_padding(spark):
    expected = {"00123": "123", " 010 ": "10", "000": "0", "9" * 20: "9" * 20}
    expected |= dict.fromkeys(["", "0" * 21, "1 2", "-1", "1.0", "12\n", None])
    assert evaluate(spark, text.account_number, expected) == expected


def test_recode_quoted_fast_path_matches_unquote_then_recode(spark):
    templates = ['"{}"', "{}", '"{}"\r', '"{} "', '""{}', '\r"\r{}']
    raw_codes = [*codes.ENTRY_TYPES, "prijem", "VYDAJ", "PŘÍJEM", "", " "]
    values = [
        None,
        *(template.format(code) for template in templates for code in raw_codes),
    ]
    lookup = (codes.ENTRY_TYPES, codes.DEFAULT_ENTRY_TYPE)
    actual = evaluate(
        spark, lambda raw: text.recode_quoted(raw, *lookup, ["VYDAJ"]), values
    )
    assert actual == evaluate(
        spark, lambda raw: text.recode(text.unquote(raw), *lookup), values
    )


def test_default_label_is_zero_only_for_loans_in_good_standing(spark):
    loans_df = table(
        spark, "label int, status string", "0,A\n0,c\n1,B\n1,d\n1,X\n1,AC\n1,"
    )
    assert loans_df.filter(banking.default_label() != F.col("label")).isEmpty()
