WITH coded AS (
    SELECT
        'account.frequency' AS code_column,
        raw.frequency AS raw_value,
        cleaned.frequency AS clean_value
    FROM raw_account AS raw
    JOIN distinct_accounts AS cleaned USING (account_id)
    UNION ALL
    SELECT
        unnest(['trans.type', 'trans.operation', 'trans.k_symbol']),
        unnest([raw.trans_type, raw.operation, raw.k_symbol]),
        unnest([cleaned.type, cleaned.operation, cleaned.k_symbol])
    FROM raw_trans AS raw
    JOIN distinct_entries AS cleaned USING (trans_id)
)
SELECT
    *,
    coalesce(clean_value NOT IN ('aftertrx', 'withdrawal'), false) AS listed,
    count(*) AS row_count
FROM coded
GROUP BY ALL
