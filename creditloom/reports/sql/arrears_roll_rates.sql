SELECT
    earlier.stage AS from_stage,
    later.stage AS to_stage,
    count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.stage) AS share
FROM staged_arrears AS earlier
JOIN staged_arrears AS later
    ON later.account_id = earlier.account_id
    AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
GROUP BY earlier.stage, later.stage
