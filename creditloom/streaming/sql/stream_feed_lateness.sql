WITH delivered AS (
    SELECT DISTINCT *, CAST(delivered_at AS DATE) AS delivery_day
    FROM ledger_records
    WHERE feed_id IS NOT NULL
)
SELECT
    delivery_day,
    count(*) AS records,
    count(*) FILTER (trans_id IS NULL OR account_id IS NULL OR date IS NULL) AS unusable_records,
    count(*) FILTER (delivery_day - date > 3) AS late_records,
    CAST(max(delivery_day - date) AS INTEGER) AS max_lag_days,
    CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM delivered
GROUP BY delivery_day
