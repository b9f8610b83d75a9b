WITH commitments AS (
    SELECT
        loan_id,
        count(order_id) AS order_count,
        CAST(coalesce(sum(standing.amount), 0) AS DECIMAL(22, 2)) AS order_total,
        CAST(coalesce(sum(standing.amount) FILTER (k_symbol IN ('loan', 'leasing')), 0)
            AS DECIMAL(22, 2)) AS credit_total
    FROM distinct_loans
    LEFT JOIN (SELECT DISTINCT * FROM clean_order) AS standing USING (account_id)
    GROUP BY loan_id
),
incomes AS (
    SELECT
        loan_id,
        coalesce(sum(amount) FILTER (type = 'deposit'), 0)
            / count(DISTINCT date_trunc('month', date)) AS monthly_income
    FROM (SELECT DISTINCT * FROM transactions_before_loan)
    GROUP BY loan_id
)
SELECT *, order_total / nullif(monthly_income, 0) AS burden
FROM commitments
LEFT JOIN incomes USING (loan_id)
