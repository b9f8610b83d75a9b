WITH sizes(table_name, row_count, column_count, loan_count) AS (
    SELECT 'demos', count(*), 6, NULL FROM district_demographics
    UNION ALL SELECT 'client_cc', count(*), 3, count(DISTINCT loan_id) FROM cards_before_loan
    UNION ALL SELECT 'trxb4loan', count(*), 15, count(DISTINCT loan_id)
        FROM transactions_before_loan
    UNION ALL SELECT 'client_demos', count(*), 8, NULL FROM client_demographics
    UNION ALL SELECT 'act_f', count(*), 3, count(DISTINCT loan_id) FROM account_features
    UNION ALL SELECT 'client_f', count(*), 9, count(DISTINCT loan_id) FROM applicant_features
    UNION ALL SELECT 'distrtict_gds', count(*), 4, NULL FROM district_debt_service
    UNION ALL SELECT 'loanratios', count(*), 7, count(DISTINCT loan_id) FROM monthly_solvency_ratios
    UNION ALL SELECT 'loanratios1', count(*), 18, count(DISTINCT loan_id) FROM loan_behaviour
    UNION ALL SELECT 'mldataset_1', count(*), 28, NULL FROM training_dataset
)
SELECT * FROM sizes
