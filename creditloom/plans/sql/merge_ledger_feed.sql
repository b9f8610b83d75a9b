SELECT * EXCLUDE (feed_id) FROM current_ledger
