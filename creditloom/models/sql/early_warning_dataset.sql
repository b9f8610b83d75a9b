WITH defaults AS (
    SELECT account_id, min(month_start) AS defaulted
    FROM staged_arrears
    WHERE stage = 3
    GROUP BY account_id
)
SELECT
    owing.account_id,
    owing.month_start,
    due,
    arrears,
    stage,
    CAST(coalesce(sum(flows.inflow), 0) AS BIGINT) AS inflow,
    CAST(coalesce(sum(flows.outflow), 0) AS BIGINT) AS outflow,
    CAST(count(*) FILTER (flows.lowest_balance < 0) AS INTEGER) AS overdrawn_months,
    min(flows.lowest_balance) AS lowest_balance,
    CASE
        WHEN owing.month_start + INTERVAL 6 MONTH > (SELECT max(date) FROM clean_trans) THEN NULL
        WHEN defaulted <= owing.month_start + INTERVAL 6 MONTH THEN 1
        ELSE 0
    END AS label
FROM staged_arrears AS owing
LEFT JOIN defaults USING (account_id)
LEFT JOIN monthly_account_cashflow AS flows
    ON flows.account_id = owing.account_id
    AND flows.month_start BETWEEN owing.month_start - INTERVAL 2 MONTH AND owing.month_start
WHERE defaulted IS NULL OR owing.month_start < defaulted
GROUP BY owing.account_id, owing.month_start, due, arrears, stage, defaulted
