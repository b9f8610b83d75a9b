WITH terms AS (
    SELECT account_id, payments, 12 * year(date) + month(date) AS first_month, duration
    FROM distinct_loans
    WHERE account_id IS NOT NULL AND date IS NOT NULL AND duration > 0 AND payments > 0
),
entries AS (SELECT *, 12 * year(date) + month(date) - 1 AS month FROM distinct_entries),
months AS (
    SELECT
        account_id,
        unnest(range(
            min(first_month),
            least(max(first_month + duration), (SELECT coalesce(max(month), 0) + 1 FROM entries))
        )) AS month
    FROM terms
    GROUP BY account_id
),
amounts AS (
    SELECT
        account_id,
        make_date(month // 12, month % 12 + 1, 1) AS month_start,
        (
            SELECT CAST(coalesce(sum(payments), 0) AS DECIMAL(22, 2))
            FROM terms
            WHERE terms.account_id = months.account_id
                AND months.month BETWEEN first_month AND first_month + duration - 1
        ) AS due,
        (
            SELECT CAST(coalesce(sum(exact_amount), 0) AS DECIMAL(22, 2))
            FROM (SELECT DISTINCT * FROM ledger_records WHERE feed_id IS NULL) AS entry
            WHERE entry.account_id = months.account_id
                AND 12 * year(date) + month(date) - 1 = months.month
                AND k_symbol = 'loanpmt'
        ) AS paid
    FROM months
)
SELECT
    *,
    CAST(sum(due - paid) OVER (PARTITION BY account_id ORDER BY month_start) AS DECIMAL(24, 2))
        AS arrears
FROM amounts
