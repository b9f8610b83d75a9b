-- Each quotient is cut off one place beyond its scale in integers, so it is rounded only once.
WITH by_operation AS (
    SELECT
        loan_id,
        status,
        coalesce(operation, 'none') AS name,
        count(amount) AS entries,
        CAST((sum(amount) * 100000 // nullif(entries, 0)) * 0.00001 AS DECIMAL(24, 4)) AS mean
    FROM transactions_before_loan
    GROUP BY loan_id, status, name
),
operations AS (
    SELECT
        loan_id,
        status,
        map(list(name), list(entries)) AS entries,
        map(list(name), list(mean)) AS mean
    FROM by_operation
    GROUP BY ALL
),
overall AS (
    SELECT
        loan_id,
        status,
        CAST(max(dur) * 12 AS INTEGER) AS months,
        max(payments) AS instalment,
        CAST(sum(payments) * 100 AS HUGEINT) AS cents,
        count(payments) AS instalments,
        sum(balance) AS total,
        count(balance) AS balances,
        min(balance) AS lowest,
        max(balance) AS highest,
        count(*) AS history,
        bool_or(negbalflag = 1) AS overdrawn
    FROM transactions_before_loan
    GROUP BY ALL
)
SELECT
    overall.loan_id,
    overall.status,
    months AS dur,
    instalment AS loanpmt,
    CAST((total * 100000 // nullif(balances, 0)) * 0.00001 AS DECIMAL(24, 4)) AS avgbal,
    lowest AS minbal,
    highest AS maxbal,
    CAST(
        (total * instalments * 100000000000 // nullif(cents * balances, 0)) * 0.000000001
        AS DECIMAL(30, 8)
    ) AS dcovratio,
    coalesce(entries['cashwithdrawal'], 0) AS num_cashwd,
    mean['cashwithdrawal'] AS avg_cashwd,
    coalesce(entries['cashdeposit'], 0) AS num_cashdep,
    mean['cashdeposit'] AS avg_cashdep,
    coalesce(entries['transferin'], 0) AS num_trin,
    mean['transferin'] AS avg_trin,
    coalesce(entries['transferout'], 0) AS num_trout,
    mean['transferout'] AS avg_trout,
    history AS sact_int_count,
    CAST(overdrawn AS INTEGER) AS negbalcount
FROM overall
JOIN operations
    ON operations.loan_id IS NOT DISTINCT FROM overall.loan_id
    AND operations.status = overall.status
