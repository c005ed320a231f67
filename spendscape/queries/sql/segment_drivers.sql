-- uses: holder_values model_labels
SELECT model, feature, if(share < 1e-12, 0, share) AS explained_share,
       (row_number() OVER (PARTITION BY model ORDER BY explained_share DESC NULLS LAST, slot))::INT
           AS place
FROM (
    SELECT model, feature, if(min(x) < max(x), var_pop(segment_mean) / var_pop(x), NULL) AS share
    FROM (
        SELECT *, avg(x) OVER (PARTITION BY model, segment, feature) AS segment_mean
        FROM model_labels JOIN feature_values USING (row_id)
    )
    GROUP BY model, feature
) JOIN feature_specs USING (feature)
