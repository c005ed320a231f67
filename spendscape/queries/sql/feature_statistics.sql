-- uses: holder_values feature_scales
SELECT feature, row_count, mean, std_dev, min(x) AS min_value, max(x) AS max_value,
       avg((x = 0)::INT) AS zero_share,
       if(min(x) < max(x), avg((x - mean) ** 3) / avg((x - mean) ** 2) ** 1.5, NULL) AS skewness
FROM feature_values JOIN feature_scales USING (feature)
GROUP BY feature, row_count, mean, std_dev
