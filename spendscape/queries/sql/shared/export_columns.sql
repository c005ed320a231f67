-- The columns of an export, by position from 1.
SELECT 1 AS position, 'cust_id' AS column_name, 'string' AS data_type
UNION ALL
SELECT slot + 2, feature, if(feature LIKE '%_trx' OR feature = 'tenure', 'int', 'double')
FROM feature_specs
