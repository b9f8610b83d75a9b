-- The newest version of each entry among those delivered by 15 January 2002.
SELECT * EXCLUDE (exact_amount, exact_balance, delivered_at, feed_id)
FROM ledger_records
WHERE trans_id IS NOT NULL AND (delivered_at IS NULL OR delivered_at <= TIMESTAMP '2002-01-15')
QUALIFY row_number()
    OVER (PARTITION BY trans_id ORDER BY delivered_at DESC NULLS LAST, feed_id DESC) = 1
