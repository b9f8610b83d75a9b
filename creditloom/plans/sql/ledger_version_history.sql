WITH records AS (
    SELECT DISTINCT * EXCLUDE (exact_amount, exact_balance)
    FROM ledger_records
    WHERE trans_id IS NOT NULL
),
contents AS (
    SELECT
        *,
        (account_id, date, type, operation, amount, balance, k_symbol, bank, account) AS content
    FROM records
),
starts AS (
    SELECT * EXCLUDE (content)
    FROM contents
    QUALIFY content IS DISTINCT FROM (
        lag(content) OVER (PARTITION BY trans_id ORDER BY delivered_at NULLS FIRST, feed_id)
    )
)
SELECT
    trans_id,
    CAST(row_number() OVER in_order AS INTEGER) AS version,
    * EXCLUDE (trans_id, delivered_at),
    delivered_at AS valid_from,
    lead(delivered_at) OVER in_order AS valid_to
FROM starts
WINDOW in_order AS (PARTITION BY trans_id ORDER BY delivered_at NULLS FIRST, feed_id)
