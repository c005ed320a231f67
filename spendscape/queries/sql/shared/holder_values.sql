-- uses: usable_holders
-- named: feature_values
-- One row per usable holder row and feature.
UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id, cust_id))::DOUBLE FROM usable_holders)
ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE x
