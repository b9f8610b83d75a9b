"""Explicit schemas for the bank's extracts. Columns are in file order and no types are inferred."""

MONEY = "decimal(12,2)"

# Target types for the district statistics, which arrive as strings and are cast during cleaning.
DISTRICT_MEASURES = {
    "a4": "int",
    "a5": "int",
    "a6": "int",
    "a7": "int",
    "a8": "int",
    "a9": "int",
    "a10": "decimal(12,2)",
    "a11": "int",
    "a12": "decimal(12,2)",
    "a13": "decimal(12,2)",
    "a14": "int",
    "a15": "int",
    "a16": "int",
}

# Raw schema for each extract kind, after parsing but before cleaning.
RAW_COLUMNS = {
    "account": {
        "account_id": "bigint",
        "district_id": "bigint",
        "frequency": "string",
        "datedate": "string",
    },
    "client": {"client_id": "bigint", "birth_date": "string", "district_id": "bigint"},
    "disp": {
        "disp_id": "bigint",
        "client_id": "bigint",
        "account_id": "bigint",
        "disp_type": "string",
    },
    "card": {
        "card_id": "bigint",
        "disp_id": "bigint",
        "card_type": "string",
        "issued": "string",
    },
    "order": {
        "order_id": "bigint",
        "account_id": "bigint",
        "bank_to": "string",
        "account_to": "string",
        "amount": MONEY,
        "k_symbol": "string",
    },
    "loan": {
        "loan_id": "bigint",
        "account_id": "bigint",
        "loan_date": "string",
        "amount": "bigint",
        "duration": "int",
        "payments": MONEY,
        "status": "string",
    },
    "trans": {
        "trans_id": "bigint",
        "account_id": "bigint",
        "trans_date": "string",
        "trans_type": "string",
        "operation": "string",
        "amount": MONEY,
        "balance": MONEY,
        "k_symbol": "string",
        "bank": "string",
        "account": "string",
    },
    "district": {
        "district_id": "bigint",
        "a2": "string",
        "a3": "string",
        **dict.fromkeys(DISTRICT_MEASURES, "string"),
    },
}

KINDS = tuple(RAW_COLUMNS)

# Types that delimited file fields are coerced to. Ledger amounts and balances are whole units.
FILE_COLUMNS = {
    **RAW_COLUMNS,
    "trans": {**RAW_COLUMNS["trans"], "amount": "bigint", "balance": "bigint"},
}

# Schemas of the Parquet tables in a source folder.
SOURCE_TABLES = {
    **{f"raw_{kind}": columns for kind, columns in RAW_COLUMNS.items()},
    "trans_feed": {
        "feed_id": "bigint",
        "delivered_at": "timestamp_ntz",
        **RAW_COLUMNS["trans"],
    },
    "extract_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "kind": "string",
        "line_text": "string",
    },
}


def record_id(kind: str) -> str:
    """Return the name of the ID column for an extract kind."""
    return next(iter(RAW_COLUMNS[kind]))


def source_schema(table: str) -> str:
    """Return a source table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SOURCE_TABLES[table].items()
    )
