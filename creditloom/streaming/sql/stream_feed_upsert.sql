SELECT * EXCLUDE (origin) FROM current_ledger
