-- raw_account := loaded_accounts
-- raw_client := loaded_clients
-- raw_disp := loaded_rights
-- raw_card := loaded_cards
-- raw_loan := loaded_loans
-- raw_trans := load_ledger_files
-- raw_district := loaded_districts
SELECT * FROM training_dataset
