-- The holder rows with an id and only finite features, each with a number of its own.
SELECT row_number() OVER () AS row_id, *
FROM card_holders
WHERE cust_id IS NOT NULL AND isfinite(COLUMNS(* EXCLUDE (cust_id))::DOUBLE)
