SELECT disp_id, client_id, account_id, trim(replace(disp_type, '"', ''), chr(13)) AS type
FROM raw_disp
