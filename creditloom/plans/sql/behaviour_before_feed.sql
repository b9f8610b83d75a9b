-- clean_loan := distinct_loans
-- clean_trans := distinct_entries
SELECT * FROM loan_behaviour
