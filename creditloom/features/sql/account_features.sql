WITH holdings AS (
    SELECT
        loan_id,
        granted.date - opened.date AS days,
        (SELECT count(*) FROM cards_before_loan AS earlier WHERE earlier.loan_id = granted.loan_id)
            AS cards,
        (
            SELECT count(role.client_id)
            FROM clean_disp AS role
            WHERE role.account_id = granted.account_id AND starts_with(upper(role.type), 'OWNER')
        ) AS owners
    FROM clean_loan AS granted
    JOIN clean_account AS opened USING (account_id)
    JOIN clean_disp USING (account_id)
    JOIN clean_client USING (client_id)
)
SELECT
    loan_id,
    CAST(sum(greatest(cards, 1) * owners) AS BIGINT) AS acholders,
    CAST(days AS INTEGER) AS yearswbank
FROM holdings
GROUP BY loan_id, days
