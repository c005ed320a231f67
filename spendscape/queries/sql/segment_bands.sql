-- uses: holder_values model_labels
SELECT model, segment, feature AS measure, low_cut, high_cut,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.95) AS p95,
       if(p05 <= low_cut, 'low', if(p05 <= high_cut, 'medium', 'high')) AS band_from,
       if(p95 <= low_cut, 'low', if(p95 <= high_cut, 'medium', 'high')) AS band_to
FROM model_labels JOIN feature_values USING (row_id) JOIN (
    SELECT feature, quantile_cont(x, 1 / 3) AS low_cut, quantile_cont(x, 2 / 3) AS high_cut
    FROM feature_values
    WHERE feature IN ('purchases', 'credit_limit', 'balance')
    GROUP BY feature
) USING (feature)
GROUP BY model, segment, feature, low_cut, high_cut
