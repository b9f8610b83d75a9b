SELECT
    trans_id,
    cleaned.account_id,
    date,
    cleaned.amount,
    cleaned.k_symbol,
    raw.operation AS raw_operation,
    CASE
        WHEN raw.operation IS NULL THEN 'missing'
        WHEN regexp_full_match(raw.operation, '[" \r]*') THEN 'blank'
        ELSE 'unknown'
    END AS reason
FROM raw_trans AS raw
JOIN distinct_entries AS cleaned USING (trans_id)
WHERE cleaned.operation IS NULL
