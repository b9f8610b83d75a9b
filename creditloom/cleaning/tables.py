"""Cleaning transforms for each extract. All are projections, with no shuffles or dropped rows."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.cleaning import codes
from creditloom.functions.caching import built_once
from creditloom.functions.dates import (
    compact_date,
    parse_date_digits,
    date_from_birth_number,
    gender_from_birth_number,
)
from creditloom.functions.numbers import parse_number, whole_units
from creditloom.functions.text import (
    account_number,
    null_if_length,
    recode,
    recode_quoted,
    replace_tokens,
    strip_quotes,
    unquote,
)
from creditloom.schemas import DISTRICT_MEASURES, RAW_COLUMNS

Columns = tuple[Column | str, ...]


def clean_account(raw: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Translate the statement frequency and parse the opening date.

    Weekly statements are reported as monthly unless ``corrected`` is set.
    """
    return raw.select(*_account_columns(corrected))


def clean_client(raw: DataFrame) -> DataFrame:
    """Derive gender and birth date from the birth number."""
    return raw.select(*_client_columns())


def clean_disp(raw: DataFrame) -> DataFrame:
    """Unquote the disposition type (the client's role on the account)."""
    return raw.select(
        "disp_id", "client_id", "account_id", unquote("disp_type").alias("type")
    )


def clean_card(raw: DataFrame) -> DataFrame:
    """Extract the date from the issue timestamp."""
    return raw.select(*_card_columns())


def clean_order(raw: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Translate the purpose of a standing order and normalise the payee's account number.

    A one-byte purpose is a placeholder and becomes null. A blank purpose remains an empty string
    unless ``corrected`` is set.
    """
    staging_columns = _unquote_columns("bank_to", "account_to", "k_symbol")
    return raw.withColumns(staging_columns).select(*_order_columns(corrected))


def clean_loan(raw: DataFrame) -> DataFrame:
    """Parse the origination date and unquote the status code."""
    return raw.select(*_loan_columns())


def clean_trans(raw: DataFrame, *, exact_money: bool = False) -> DataFrame:
    """Translate transaction codes, parse the date and normalise the counterparty columns.

    Amounts and balances are rounded to whole units unless ``exact_money`` is set. Extra columns,
    such as ingestion metadata, are passed through after the ten transaction columns.
    """
    extra_columns = [name for name in raw.columns if name not in RAW_COLUMNS["trans"]]
    staging_columns = {
        **_unquote_columns("bank", "account"),
        "_digits": parse_date_digits(F.col("trans_date")),
    }
    return raw.withColumns(staging_columns).select(
        *_trans_columns(exact_money), *extra_columns
    )


def clean_district(raw: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Unquote the names and cast the statistics to their declared types.

    Non-numeric values such as ``?`` become 0, or null if ``corrected`` is set.
    """
    return raw.select(*_district_columns(corrected))


def clean_table(name: str, raw: DataFrame, *, corrected: bool = False) -> DataFrame:
    """Apply the named table's cleaning transform, passing ``corrected`` where supported."""
    transforms = {
        "account": partial(clean_account, corrected=corrected),
        "client": clean_client,
        "disp": clean_disp,
        "card": clean_card,
        "order": partial(clean_order, corrected=corrected),
        "loan": clean_loan,
        "trans": clean_trans,
        "district": partial(clean_district, corrected=corrected),
    }
    return transforms[name](raw)


def _unquote_columns(*columns: str) -> dict[str, Column]:
    # A separate projection unquotes each value once, however often the next one references it.
    return {name: unquote(name) for name in columns}


@built_once
def _account_columns(corrected: bool) -> Columns:
    frequencies = codes.CORRECTED_FREQUENCIES if corrected else codes.FREQUENCIES
    return (
        "account_id",
        "district_id",
        recode("frequency", frequencies, codes.DEFAULT_FREQUENCY).alias("frequency"),
        compact_date(F.col("datedate")).alias("date"),
    )


@built_once
def _client_columns() -> Columns:
    return (
        "client_id",
        gender_from_birth_number("birth_date").alias("gender"),
        date_from_birth_number("birth_date").alias("birth_date"),
        "district_id",
    )


@built_once
def _card_columns() -> Columns:
    return (
        "card_id",
        "disp_id",
        F.col("card_type").alias("type"),
        compact_date(F.substring("issued", 1, 6)).alias("issued"),
    )


@built_once
def _order_columns(corrected: bool) -> Columns:
    purpose = null_if_length(
        replace_tokens(F.trim("k_symbol"), codes.ORDER_PURPOSES), 1
    )
    return (
        "order_id",
        "account_id",
        "bank_to",
        account_number("account_to").alias("account_to"),
        "amount",
        (null_if_length(purpose, 0) if corrected else purpose).alias("k_symbol"),
    )


@built_once
def _loan_columns() -> Columns:
    return (
        "loan_id",
        "account_id",
        compact_date(F.col("loan_date")).alias("date"),
        "amount",
        "duration",
        "payments",
        unquote("status").alias("status"),
    )


@built_once
def _trans_columns(exact_money: bool) -> Columns:
    money_column = F.col if exact_money else whole_units
    transaction_type = recode_quoted(
        F.col("trans_type"),
        codes.ENTRY_TYPES,
        codes.DEFAULT_ENTRY_TYPE,
        unlisted=[codes.STANDARD_WITHDRAWAL_CODE],
    )
    return (
        "trans_id",
        "account_id",
        compact_date(F.col("trans_date"), F.col("_digits")).alias("date"),
        transaction_type.alias("type"),
        recode_quoted(F.col("operation"), codes.OPERATIONS).alias("operation"),
        money_column("amount").alias("amount"),
        money_column("balance").alias("balance"),
        recode_quoted(F.col("k_symbol"), codes.ENTRY_PURPOSES).alias("k_symbol"),
        null_if_length(F.col("bank"), 0).alias("bank"),
        account_number("account").alias("account"),
    )


@built_once
def _district_columns(corrected: bool) -> Columns:
    trim_chars = F.lit(" \r")
    fallback = None if corrected else 0
    return (
        "district_id",
        strip_quotes("a2").alias("a2"),
        strip_quotes("a3").alias("a3"),
        *(
            parse_number(F.btrim(name, trim_chars), data_type, fallback).alias(name)
            for name, data_type in DISTRICT_MEASURES.items()
        ),
    )
