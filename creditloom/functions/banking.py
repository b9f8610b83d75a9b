"""Shared banking business rules, defined as column expressions over the cleaned tables."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import bucketize, flag

# Loan status codes: A = finished and paid, B = finished and unpaid,
# C = running and in good standing, D = running and in arrears.
GOOD_STATUSES = ("A", "C")
BAD_STATUSES = ("B", "D")
FINISHED_STATUSES = ("A", "B")
RUNNING_STATUSES = ("C", "D")
KNOWN_STATUSES = FINISHED_STATUSES + RUNNING_STATUSES

# Inclusive upper bounds of the first six age brackets; the seventh is open-ended.
AGE_BRACKET_UPPER_BOUNDS = (17, 24, 34, 44, 54, 64)


def has_status(statuses: tuple[str, ...], status_col: str = "status") -> Column:
    """Check whether the loan status is in ``statuses``, ignoring its case. Never returns null."""
    return F.coalesce(F.upper(status_col).isin(*statuses), F.lit(False))


def default_label() -> Column:
    """Return 0 for a loan in good standing and 1 otherwise, including null or unknown statuses."""
    return flag(~has_status(GOOD_STATUSES))


def is_owner(role: Column | str) -> Column:
    """Check whether an account role starts with OWNER, ignoring case."""
    return F.upper(role).startswith("OWNER")


def age_bracket(age: Column) -> Column:
    """Return the age bracket, from 1 to 7."""
    return bucketize(age, AGE_BRACKET_UPPER_BOUNDS)


def booking_sort_key() -> Column:
    """Return a numeric key that sorts transactions in booking order: by date, then by id.

    Unlike a (date, id) struct, the key is fixed-width, so it avoids a sort-based aggregation.
    """
    epoch_day = F.unix_date("date").cast("decimal(7,0)")
    return epoch_day * Decimal(1 << 64) + F.coalesce("trans_id", F.lit(-1 << 63))


def is_overdrawn() -> Column:
    """Check whether the balance after a transaction is negative."""
    return F.col("balance") < 0


def is_penalty() -> Column:
    """Check whether a transaction is a penalty interest charge."""
    return F.col("k_symbol") == "sanctionint"


def is_deposit() -> Column:
    """Check whether a transaction is a deposit."""
    return F.col("type") == "deposit"


def inflow() -> Column:
    """Return the amount for incoming transactions, otherwise null."""
    return F.when(is_deposit(), F.col("amount"))


def outflow() -> Column:
    """Return the amount for outgoing transactions, otherwise null."""
    return F.when(~is_deposit(), F.col("amount"))
