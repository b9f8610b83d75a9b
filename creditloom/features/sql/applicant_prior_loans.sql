WITH related AS (
    SELECT own.account_id, other.account_id AS other_account
    FROM account_owners AS own
    JOIN account_owners AS other USING (client_id)
    UNION
    SELECT account_id, account_id FROM clean_loan
),
pairs AS (
    SELECT
        granted.loan_id,
        earlier.loan_id AS earlier_loan,
        earlier.payments,
        granted.date - earlier.date AS days,
        date_diff('month', earlier.date, granted.date) <= earlier.duration AS is_open
    FROM distinct_loans AS granted
    JOIN related USING (account_id)
    LEFT JOIN distinct_loans AS earlier
        ON earlier.account_id = other_account AND earlier.date < granted.date
    WHERE granted.date IS NOT NULL
)
SELECT
    loan_id,
    count(earlier_loan) AS prior_loans,
    count(*) FILTER (is_open) AS open_loans,
    CAST(coalesce(sum(payments) FILTER (is_open), 0) AS DECIMAL(22, 2)) AS open_payments,
    CAST(min(days) AS INTEGER) AS days_since_last
FROM pairs
GROUP BY loan_id
