"""Factories for synthetic raw ledger, feed and loan rows; tests set only the relevant fields."""

from datetime import datetime
from decimal import Decimal


def make_entry(
    trans_id: int | None, account_id: int | None, day: str, balance: int | None
) -> tuple:
    """Build a raw ledger row for a cash deposit of 10."""
    balance = None if balance is None else Decimal(balance)
    return (
        trans_id,
        account_id,
        day,
        '"PRIJEM"',
        '"VKLAD"',
        Decimal(10),
        balance,
        '""',
        '""',
        "\r",
    )


def delivery(feed_id: int, day_of_month: int, entry: tuple) -> tuple:
    """Build a feed row for a raw entry delivered in January 2002."""
    return feed_id, datetime(2002, 1, day_of_month, 23, 30), *entry


def raw_loan(loan_id: int, account_id: int, day: str, months: int = 12) -> tuple:
    """Build a raw row for an active loan with an instalment of 100."""
    return loan_id, account_id, day, 100 * months, months, Decimal(100), '"C"'
