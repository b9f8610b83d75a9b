-- Each account and person whose role on it makes them an owner.
SELECT DISTINCT account_id, client_id
FROM clean_disp
WHERE starts_with(upper(trim(type, ' ')), 'OWNER') AND client_id IS NOT NULL
