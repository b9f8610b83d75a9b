-- The newest version of each entry, with where it came from.
SELECT
    * EXCLUDE (exact_amount, exact_balance, delivered_at),
    CASE
        WHEN feed_id IS NULL THEN 'extract'
        WHEN trans_id IN (SELECT trans_id FROM raw_trans) THEN 'updated'
        ELSE 'inserted'
    END AS origin
FROM ledger_records
WHERE trans_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY trans_id ORDER BY delivered_at DESC NULLS LAST, feed_id DESC) = 1
