-- uses: usable_holders
SELECT cust_id,
       coalesce(COLUMNS(* EXCLUDE (row_id, cust_id))
                / nullif(stddev_samp(COLUMNS(* EXCLUDE (row_id, cust_id))) OVER (), 0), 0)
FROM usable_holders
