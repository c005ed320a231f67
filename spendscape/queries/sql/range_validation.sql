-- uses: holder_cells
SELECT holder AS cust_id, feature, if(isinf(x), NULL, x) AS bad_value,
       CASE WHEN isinf(x) THEN 'infinite'
            WHEN x < min_value THEN 'below'
            WHEN x > max_value THEN 'above' END AS fault
FROM holder_cells JOIN feature_specs ON feature = column_name
WHERE NOT is_gap AND fault IS NOT NULL
