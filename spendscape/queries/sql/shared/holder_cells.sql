-- uses: export_columns
-- One row per holder row and column, gaps included. A present id counts as the number 0.
SELECT *, x IS NULL OR isnan(x) AS is_gap
FROM (
    SELECT * FROM (
        SELECT row_number() OVER () AS row_id, cust_id AS holder,
               if(cust_id IS NULL, NULL, 0)::DOUBLE AS cust_id,
               COLUMNS(* EXCLUDE (cust_id))::DOUBLE
        FROM card_holders
    ) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (row_id, holder))))
) JOIN export_columns USING (column_name)
