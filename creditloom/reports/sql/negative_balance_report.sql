SELECT
    loan_id,
    CAST(year(date) AS INTEGER) AS year,
    CAST(month(date) AS INTEGER) AS month,
    count(*) FILTER (balance < 0) AS negc
FROM transactions_before_loan
GROUP BY ALL
ORDER BY negc DESC, loan_id, year, month
