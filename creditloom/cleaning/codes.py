"""Mappings from the Czech codes in the raw extracts to the English values in the cleaned tables."""

# Account statement frequency. The uncorrected mapping reports weekly statements as monthly.
FREQUENCIES = {"POPLATEK MESICNE": "monthly", "POPLATEK TYDNE": "monthly"}
CORRECTED_FREQUENCIES = {**FREQUENCIES, "POPLATEK TYDNE": "weekly"}
DEFAULT_FREQUENCY = "aftertrx"

# Standing order purpose. Keys are matched as substrings and replaced in this order.
ORDER_PURPOSES = {
    "SIPO": "household",
    "UVER": "loan",
    "POJISTNE": "insurance",
    "LEASING": "leasing",
}

# Transaction direction (credit or debit).
ENTRY_TYPES = {"PRIJEM": "deposit", "VYBER": "cashwithdrawal"}
DEFAULT_ENTRY_TYPE = "withdrawal"
STANDARD_WITHDRAWAL_CODE = "VYDAJ"

# Transaction method (cash, card or transfer).
OPERATIONS = {
    "VKLAD": "cashdeposit",
    "PREVOD Z UCTU": "transferin",
    "VYBER": "cashwithdrawal",
    "VYBER KARTOU": "ccwithdrawal",
    "PREVOD NA UCET": "transferout",
}

# Transaction purpose.
ENTRY_PURPOSES = {
    "DUCHOD": "pension",
    "UVER": "loanpmt",
    "SIPO": "household",
    "UROK": "interest",
    "SANKC. UROK": "sanctionint",
    "POJISTNE": "insurance",
    "SLUZBY": "pmtforstt",
}
