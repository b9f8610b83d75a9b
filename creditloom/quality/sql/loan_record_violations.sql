WITH checked AS (
    SELECT
        loan_id,
        opened.account_id IS NULL AS unknown_account,
        granted.date IS NULL AS no_date,
        granted.date < opened.date AS before_opening,
        (amount > 0 AND duration > 0 AND payments > 0) IS NOT TRUE AS bad_terms,
        NOT bad_terms AND abs(amount - duration * CAST(payments AS DECIMAL(25, 2))) > 1
            AS amount_mismatch,
        (upper(status) IN ('A', 'B', 'C', 'D')) IS NOT TRUE AS unknown_status
    FROM distinct_loans AS granted
    LEFT JOIN distinct_accounts AS opened ON opened.account_id = granted.account_id
)
SELECT loan_id, violation
FROM checked UNPIVOT (broken FOR violation IN (* EXCLUDE (loan_id)))
WHERE broken
