-- clean_loan := distinct_loans
-- clean_trans := merge_ledger_feed
SELECT * FROM loan_behaviour
