-- uses: holder_values model_labels feature_scales
SELECT model, segment, feature, count(*) AS holders, avg(x) AS mean,
       min(x) AS min_value, max(x) AS max_value, median(x) AS median,
       avg(x) / nullif(s.mean, 0) AS lift
FROM model_labels JOIN feature_values USING (row_id) JOIN feature_scales s USING (feature)
GROUP BY model, segment, feature, s.mean
