"""Expressions for parsing numbers and for exact arithmetic on monetary amounts.

All rounding is half away from zero (HALF_UP), and invalid data never raises in ANSI mode.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal type that holds any bigint.
WIDE_INTEGER = "decimal(20,0)"

# Matches a decimal number with optional sign and exponent, or an empty string.
NUMBER_OR_EMPTY = r"(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)?"

_GUARD_DIGITS = 13
_LOW_BITS = 20
# Matches zero with an exponent, or a negative exponent so large that expanding it stalls a task.
_ZERO_OR_UNDERFLOW_PATTERN = r"\A[+-]?[0.]++[eE]|[eE]-0*+[0-9]{5}"


def is_malformed_number(text: Column) -> Column:
    """Check whether text is neither empty nor a decimal number with optional sign and exponent."""
    return ~text.rlike(rf"\A{NUMBER_OR_EMPTY}\z")


def parse_number(
    text: Column, data_type: str, malformed_default: int | None = 0
) -> Column:
    """Cast trimmed text to an integer or decimal type, rounding to the target scale.

    Empty strings and overflowing values return null; malformed input returns ``malformed_default``.
    """
    # A direct cast to an integer type would reject fractions instead of rounding them.
    rounded = text if data_type.startswith("decimal") else text.try_cast(WIDE_INTEGER)
    has_exponent = text.contains("e") | text.contains("E")
    return (
        F.when(text == "", None)
        .when(is_malformed_number(text), malformed_default)
        .when(has_exponent & text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), 0)
        .otherwise(rounded.try_cast(data_type))
        .cast(data_type)
    )


def whole_units(money: Column | str) -> Column:
    """Round a monetary amount to whole currency units."""
    return F.round(money).cast("bigint")


def wide_sum(value: Column) -> Column:
    """Sum bigints exactly as a decimal, with a million times the range of a bigint sum.

    Summing the high and low bits separately is three times as fast as summing decimals.
    """
    high_sum = F.sum(F.shiftright(value, _LOW_BITS)).cast(WIDE_INTEGER)
    return high_sum * (1 << _LOW_BITS) + F.sum(value.bitwiseAND((1 << _LOW_BITS) - 1))


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int, scale: int
) -> Column:
    """Divide two integers without double-rounding error. Return null if the denominator is 0.

    Spark picks its own scale for a decimal quotient, and rounding that again can be off by one in
    the last place. Using as many guard digits as the denominator has digits prevents this. Larger
    values fall back to subtracting the remainder first, which is exact but much slower.
    """
    result_type = f"decimal({precision},{scale})"
    divisor = denominator.try_cast("decimal(28,0)")
    guarded_quotient = F.try_divide(
        numerator.try_cast(f"decimal(38,{scale + _GUARD_DIGITS})"),
        denominator.try_cast(f"decimal({_GUARD_DIGITS},0)"),
    )
    dividend = numerator.try_cast(f"decimal(37,{scale + 1})")
    remainder = F.try_mod(dividend, divisor * Decimal(1).scaleb(-scale - 1))
    truncated_quotient = F.try_divide(dividend - remainder, divisor)
    return F.coalesce(
        guarded_quotient.try_cast(result_type), truncated_quotient.try_cast(result_type)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def bucketize(value: Column, upper_bounds: Sequence[int]) -> Column:
    """Return the value's 1-based bucket index, given inclusive upper bounds in ascending order.

    Values above the last bound go in an extra bucket. Nulls are preserved.
    """
    return sum(((value > bound).cast("int") for bound in upper_bounds), F.lit(1))
