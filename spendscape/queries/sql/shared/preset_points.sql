-- Each row of feature_values under the stored projection.
SELECT row_id,
       sum(x / divisor * load_1 ORDER BY slot) AS pc1,
       sum(x / divisor * load_2 ORDER BY slot) AS pc2
FROM feature_values JOIN feature_specs USING (feature)
GROUP BY row_id
