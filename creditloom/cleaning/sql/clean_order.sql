WITH unquoted AS (
    SELECT
        order_id,
        account_id,
        amount,
        trim(replace(COLUMNS(['bank_to', 'account_to', 'k_symbol']), '"', ''), chr(13))
    FROM raw_order
),
translated AS (
    SELECT
        *,
        trim(k_symbol, ' ')
            .replace('SIPO', 'household')
            .replace('UVER', 'loan')
            .replace('POJISTNE', 'insurance')
            .replace('LEASING', 'leasing') AS purpose
    FROM unquoted
)
SELECT
    order_id,
    account_id,
    bank_to,
    CAST(TRY_CAST(regexp_extract(account_to, '^ *([0-9]{1,20}) *$', 1) AS HUGEINT) AS VARCHAR)
        AS account_to,
    amount,
    if(strlen(purpose) = 1, NULL, purpose) AS k_symbol
FROM translated
