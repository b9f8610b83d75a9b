WITH RECURSIVE history AS (SELECT * FROM staged_arrears WHERE month_start <= DATE '2001-12-01'),
seen_moves AS (
    SELECT
        earlier.stage AS from_stage,
        later.stage AS to_stage,
        count(*) / sum(count(*)) OVER (PARTITION BY earlier.stage) AS share
    FROM history AS earlier
    JOIN history AS later
        ON later.account_id = earlier.account_id
        AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
    WHERE earlier.stage < 3
    GROUP BY earlier.stage, later.stage
),
moves AS (SELECT * FROM seen_moves UNION ALL SELECT 3, 3, 1),
chances AS (
    SELECT 0 AS months, 3 AS stage, CAST(1 AS DOUBLE) AS chance
    UNION ALL
    SELECT months + 1, from_stage, sum(share * chance)
    FROM chances
    JOIN moves ON to_stage = stage
    WHERE months < 12
    GROUP BY months, from_stage
),
outstanding AS (
    SELECT
        account_id,
        sum(payments * greatest(duration - date_diff('month', date, DATE '2001-12-01'), 0)) AS ahead
    FROM distinct_loans
    WHERE account_id IS NOT NULL AND date <= DATE '2001-12-31' AND duration > 0 AND payments > 0
    GROUP BY account_id
),
latest AS (
    SELECT * FROM history QUALIFY month_start = max(month_start) OVER (PARTITION BY account_id)
),
exposed AS (
    SELECT
        account_id,
        coalesce(stage, 0) AS stage,
        coalesce(arrears, 0) AS arrears,
        CAST(greatest(arrears, 0) + ahead AS DECIMAL(26, 2)) AS exposure
    FROM outstanding
    LEFT JOIN latest USING (account_id)
)
SELECT exposed.*, coalesce(chance, 0) AS probability, exposure * coalesce(chance, 0) AS provision
FROM exposed
LEFT JOIN chances ON chances.stage = exposed.stage AND months = 12
WHERE exposure > 0
