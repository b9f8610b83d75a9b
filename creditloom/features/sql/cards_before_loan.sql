SELECT card_id, loan_id, account_id
FROM clean_loan
JOIN clean_disp USING (account_id)
JOIN clean_card USING (disp_id)
JOIN clean_client USING (client_id)
WHERE issued < date
