-- Passing through ten decimals rounds a half that floating point left a hair short.
WITH months AS (
    SELECT
        loan_id,
        date_trunc('month', date) AS month,
        max(dur) AS years,
        max(status) AS label,
        CAST(max(payments) AS DOUBLE) AS pmt,
        avg(balance) AS bal,
        avg(amount) FILTER (type = 'deposit') AS dep,
        avg(amount) FILTER (type <> 'deposit') AS wd,
        bool_or(negbalflag = 1) AS overdrawn
    FROM transactions_before_loan
    GROUP BY ALL
)
SELECT
    loan_id,
    CAST(max(years) * 12 AS INTEGER) AS dur,
    max(label) AS status,
    avg(bal / nullif(pmt, 0))::DECIMAL(38, 10)::DECIMAL(24, 2) AS loanpmtcovratio,
    avg(bal / nullif(wd + pmt, 0))::DECIMAL(38, 10)::DECIMAL(24, 2) AS solvencyratio,
    (avg(dep) / nullif(avg(wd), 0))::DECIMAL(38, 10)::DECIMAL(24, 2) AS dpwdratio,
    CAST(bool_or(overdrawn) AS INTEGER) AS negbalflag
FROM months
GROUP BY loan_id
