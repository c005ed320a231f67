SELECT *
FROM card_holders
WHERE cust_id IS NOT NULL AND NOT isnan(COLUMNS(* EXCLUDE (cust_id))::DOUBLE)
