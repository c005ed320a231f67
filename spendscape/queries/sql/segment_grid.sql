-- uses: holder_values model_labels
WITH bins AS (
    SELECT row_id, feature,
           if(low = high, 0, least(floor(20 * (x - low) / (high - low)), 19))::INT AS bin
    FROM feature_values
    JOIN (SELECT feature, min(x) AS low, max(x) AS high FROM feature_values GROUP BY ALL)
    USING (feature)
)
SELECT model, x.feature AS x_measure, segment, x.bin AS x_bin, y.bin AS y_bin, count(*) AS holders
FROM model_labels JOIN bins x USING (row_id) JOIN bins y USING (row_id)
WHERE x.feature IN ('credit_limit', 'balance') AND y.feature = 'purchases'
GROUP BY ALL
