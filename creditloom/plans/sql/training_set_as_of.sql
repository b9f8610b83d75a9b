-- clean_trans := ledger_as_of
SELECT * FROM training_dataset
