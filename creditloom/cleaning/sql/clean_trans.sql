SELECT * EXCLUDE (exact_amount, exact_balance, feed_id, delivered_at)
FROM ledger_records
WHERE feed_id IS NULL
