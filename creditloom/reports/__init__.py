"""Reports on accounts, arrears and the loan book, and profiles of the training set."""
