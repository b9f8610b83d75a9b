-- clean_account := distinct_accounts
-- clean_loan := distinct_loans
-- clean_trans := distinct_entries
-- clean_district := strict_districts
WITH first_owners AS (
    SELECT *
    FROM account_owners
    JOIN clean_client USING (client_id)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY client_id) = 1
),
holders AS (
    SELECT account_id, count(DISTINCT client_id) AS acholders
    FROM clean_disp
    JOIN clean_client USING (client_id)
    GROUP BY account_id
),
penalties AS (
    SELECT loan_id, count(*) FILTER (k_symbol = 'sanctionint') AS entries
    FROM transactions_before_loan
    GROUP BY loan_id
)
SELECT
    behaviour.* REPLACE (penalties.entries AS sact_int_count),
    CAST(loan_id IN (SELECT loan_id FROM cards_before_loan) AS INTEGER) AS ccflag,
    acholders,
    CAST(granted.date - opened.date AS INTEGER) AS yearswbank,
    gender,
    CAST(
        date_diff('year', birth_date, granted.date)
        - if(strftime(granted.date, '%m%d') < strftime(birth_date, '%m%d'), 1, 0)
        AS INTEGER
    ) AS aplicant_age,
    CAST(1 + list_sum([CAST(aplicant_age > top AS INTEGER) FOR top IN [17, 24, 34, 44, 54, 64]])
        AS INTEGER) AS agebracket,
    ratios.gds,
    ratios.urbanratio,
    home.avgsal,
    ratios.avgunemprate,
    home.selfemprate
FROM loan_behaviour AS behaviour
JOIN penalties USING (loan_id)
JOIN clean_loan AS granted USING (loan_id)
JOIN clean_account AS opened USING (account_id)
JOIN holders USING (account_id)
JOIN first_owners USING (account_id)
JOIN district_debt_service AS ratios ON ratios.district_id = first_owners.district_id
JOIN district_demographics AS home ON home.district_id = first_owners.district_id
