WITH accounts AS (
    SELECT
        account_id,
        min(month_start) AS first_month,
        min(month_start) FILTER (due > 0 AND arrears >= 3 * due) AS fell_behind
    FROM loan_arrears_by_month
    GROUP BY account_id
)
SELECT
    CAST(year(first_month) AS INTEGER) AS vintage,
    CAST(date_diff('month', first_month, month_start) + 1 AS INTEGER) AS months_on_book,
    count(*) AS accounts,
    count(*) FILTER (fell_behind <= month_start) AS ever_behind,
    ever_behind / count(*) AS share
FROM loan_arrears_by_month
JOIN accounts USING (account_id)
GROUP BY vintage, months_on_book
