-- uses: holder_values fitted_points
SELECT cust_id, list(x ORDER BY slot) AS raw_vector, list(scaled ORDER BY slot) AS scaled_vector,
       [pc1, pc2] AS point
FROM usable_holders
JOIN fitted_points USING (row_id)
JOIN feature_values USING (row_id)
JOIN scaled_values USING (row_id, feature)
JOIN feature_specs USING (feature)
GROUP BY row_id, cust_id, pc1, pc2
