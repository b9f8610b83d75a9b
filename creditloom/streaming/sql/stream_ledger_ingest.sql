SELECT * FROM distinct_entries WHERE account_id IS NOT NULL AND date IS NOT NULL
