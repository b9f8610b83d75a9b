WITH placed AS (
    SELECT
        a3 AS region,
        district_id,
        CAST(year(granted.date) AS INTEGER) AS loan_year,
        amount AS lent,
        upper(status) IN ('B', 'D') AS bad
    FROM distinct_loans AS granted
    LEFT JOIN distinct_accounts USING (account_id)
    LEFT JOIN clean_district USING (district_id)
)
SELECT
    CAST(3 - grouping(region) - grouping(district_id) - grouping(loan_year) AS INTEGER) AS depth,
    region,
    district_id,
    loan_year,
    count(*) AS loans,
    count(*) FILTER (bad) AS bad_loans,
    CAST(coalesce(sum(lent), 0) AS BIGINT) AS amount,
    CAST(coalesce(sum(lent) FILTER (bad), 0) AS BIGINT) AS bad_amount,
    bad_loans / loans AS default_rate
FROM placed
GROUP BY ROLLUP (region, district_id, loan_year)
HAVING count(*) > 0
