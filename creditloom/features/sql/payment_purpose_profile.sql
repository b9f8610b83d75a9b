WITH entries AS (
    SELECT DISTINCT loan_id, trans_id, coalesce(k_symbol, 'none') AS purpose, amount
    FROM transactions_before_loan
),
by_purpose AS (
    SELECT loan_id, purpose, count(*) AS n, CAST(sum(amount) AS BIGINT) AS total
    FROM entries
    GROUP BY ALL
),
by_loan AS (
    SELECT loan_id, map(list(purpose), list(n)) AS n, map(list(purpose), list(total)) AS total
    FROM by_purpose
    GROUP BY loan_id
)
SELECT loan_id, coalesce(COLUMNS('^(num|sum)_'), 0)
FROM (
    SELECT
        loan_id,
        n['pension'] AS num_pension, total['pension'] AS sum_pension,
        n['loanpmt'] AS num_loanpmt, total['loanpmt'] AS sum_loanpmt,
        n['household'] AS num_household, total['household'] AS sum_household,
        n['interest'] AS num_interest, total['interest'] AS sum_interest,
        n['sanctionint'] AS num_sanctionint, total['sanctionint'] AS sum_sanctionint,
        n['insurance'] AS num_insurance, total['insurance'] AS sum_insurance,
        n['pmtforstt'] AS num_pmtforstt, total['pmtforstt'] AS sum_pmtforstt,
        n['none'] AS num_none, total['none'] AS sum_none
    FROM by_loan
)
