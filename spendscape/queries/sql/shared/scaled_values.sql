-- uses: feature_scales
-- Each value divided by its feature's deviation, as it is and after centring.
SELECT row_id, feature,
       if(std_dev > 0, x / std_dev, 0) AS scaled,
       if(std_dev > 0, (x - mean) / std_dev, 0) AS centred
FROM feature_values JOIN feature_scales USING (feature)
