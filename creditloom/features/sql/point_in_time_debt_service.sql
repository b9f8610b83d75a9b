WITH placed AS (
    SELECT loan_id, granted.date, payments, district_id, avgsal
    FROM distinct_loans AS granted
    JOIN distinct_accounts USING (account_id)
    JOIN district_demographics USING (district_id)
    WHERE granted.date IS NOT NULL
)
SELECT
    placed.loan_id,
    placed.district_id,
    count(earlier.payments) AS earlier_loans,
    CAST(
        (CAST(sum(earlier.payments) * 1000 AS HUGEINT) // nullif(earlier_loans * placed.avgsal, 0))
        * 0.001 AS DECIMAL(14, 2)
    ) AS gds
FROM placed
LEFT JOIN placed AS earlier
    ON earlier.district_id = placed.district_id AND earlier.date < placed.date
GROUP BY placed.loan_id, placed.district_id, placed.avgsal
