-- The quotient is cut off one place beyond its scale in integers, so it is rounded only once.
WITH instalments AS (
    SELECT district_id, CAST(sum(payments) * 100 AS HUGEINT) AS cents, count(payments) AS loans
    FROM clean_loan
    JOIN clean_account USING (account_id)
    WHERE district_id IN (SELECT district_id FROM clean_client)
    GROUP BY district_id
),
salaries AS (
    SELECT district_id, max(avgsal) AS salary FROM district_demographics GROUP BY district_id
)
SELECT
    district_id,
    CAST((cents * 10 // nullif(loans * salary, 0)) * 0.001 AS DECIMAL(14, 2)) AS gds,
    urbanratio,
    CAST(0.5 * un95 + 0.5 * un96 AS DECIMAL(17, 6)) AS avgunemprate
FROM instalments
JOIN salaries USING (district_id)
JOIN district_demographics USING (district_id)
