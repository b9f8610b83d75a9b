"""Expressions for parsing the extracts' six-digit dates and for date arithmetic.

Two-digit years limit booking dates to the range 1970-2069. The jobs rely on this bound: after
aggregating to one row per key and day, each key has at most 36,525 rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_YEAR = 1970
LAST_YEAR = 2069

_SIX_DIGITS = r"\A[0-9]{6}\z"
_FEMALE_MONTH_OFFSET = 50


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from integer parts, or return null if the date is invalid."""
    days_in_month = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    date = F.when((day <= 28) | (day <= days_in_month), F.make_date(year, month, day))
    return F.when(month.between(1, 12) & (day >= 1), date)


def parse_date_digits(text: Column) -> Column:
    """Parse six digits as an integer. A range check skips the cast for clearly malformed input."""
    return F.when(text.between("000000", "999999"), text.try_cast("int"))


def compact_date(text: Column, digits: Column | None = None) -> Column:
    """Parse ``YYMMDD``, mapping years 70-99 to 19xx and 00-69 to 20xx. Invalid dates return null.

    Spark's ``yyMMdd`` pattern would put every year in the 2000s and is several times slower.
    Passing ``digits`` precomputed with :func:`parse_date_digits` roughly halves the cost again.
    """
    short_year, month, day = _split_digit_pairs(
        text.try_cast("int") if digits is None else digits
    )
    year = FIRST_YEAR + F.pmod(short_year - FIRST_YEAR, 100)
    return F.when(text.rlike(_SIX_DIGITS), date_from_parts(year, month, day))


def gender_from_birth_number(birth_number: Column | str) -> Column:
    """Return ``f`` if the two-digit month exceeds 12, otherwise ``m``, even for malformed input."""
    month = F.substring(birth_number, 3, 2)
    return F.when(month.rlike("[0-9]{2}") & (month > "12"), "f").otherwise("m")


def date_from_birth_number(birth_number: Column | str) -> Column:
    """Parse ``YYMMDD`` as a 19xx date, ignoring any suffix. Women's months are offset by 50."""
    digits = F.substring(birth_number, 1, 6)
    short_year, month_field, day = _split_digit_pairs(digits.try_cast("int"))
    date = date_from_parts(1900 + short_year, month_field % _FEMALE_MONTH_OFFSET, day)
    return F.when(digits.rlike(_SIX_DIGITS), date)


def month_number(date: Column | str) -> Column:
    """Return calendar months since year 0 as a bigint, so adding a duration cannot overflow."""
    return F.year(date).cast("bigint") * 12 + F.month(date) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a :func:`month_number` value."""
    return F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))


def calendar_age(as_of: Column | str, birth_date: Column | str) -> Column:
    """Return the age reached in the calendar year of ``as_of``, ignoring month and day."""
    return F.year(as_of) - F.year(birth_date)


def completed_age(as_of: Column | str, birth_date: Column | str) -> Column:
    """Return the age in completed years. A 29 February birthday is 1 March in non-leap years."""

    def to_mmdd(date: Column | str) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    return calendar_age(as_of, birth_date) - (
        to_mmdd(as_of) < to_mmdd(birth_date)
    ).cast("int")


def _split_digit_pairs(number: Column) -> tuple[Column, Column, Column]:
    return (number / 10_000).cast("int"), (number / 100).cast("int") % 100, number % 100
