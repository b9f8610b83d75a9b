-- The cleaned rows of the ledger extract and of the feed, with money also unrounded.
-- Rows of the extract have no feed_id.
WITH unquoted AS (
    SELECT
        * EXCLUDE (trans_type, operation, k_symbol, bank, account),
        trim(
            replace(COLUMNS(['trans_type', 'operation', 'k_symbol', 'bank', 'account']), '"', ''),
            chr(13)
        )
    FROM (FROM raw_trans UNION ALL BY NAME FROM trans_feed)
)
SELECT
    trans_id,
    account_id,
    day AS date,
    coalesce(MAP {'PRIJEM': 'deposit', 'VYBER': 'cashwithdrawal'}[upper(trans_type)], 'withdrawal')
        AS type,
    MAP {
        'VKLAD': 'cashdeposit',
        'PREVOD Z UCTU': 'transferin',
        'VYBER': 'cashwithdrawal',
        'VYBER KARTOU': 'ccwithdrawal',
        'PREVOD NA UCET': 'transferout'
    }[upper(operation)] AS operation,
    CAST(round(amount) AS BIGINT) AS amount,
    CAST(round(balance) AS BIGINT) AS balance,
    MAP {
        'DUCHOD': 'pension',
        'UVER': 'loanpmt',
        'SIPO': 'household',
        'UROK': 'interest',
        'SANKC. UROK': 'sanctionint',
        'POJISTNE': 'insurance',
        'SLUZBY': 'pmtforstt'
    }[upper(k_symbol)] AS k_symbol,
    nullif(bank, '') AS bank,
    CAST(TRY_CAST(regexp_extract(account, '^ *([0-9]{1,20}) *$', 1) AS HUGEINT) AS VARCHAR)
        AS account,
    unquoted.amount AS exact_amount,
    unquoted.balance AS exact_balance,
    feed_id,
    delivered_at
FROM unquoted
LEFT JOIN booking_days ON text = trans_date
