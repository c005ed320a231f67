-- uses: holder_values principal_axes
SELECT (row_number() OVER (ORDER BY squared_error DESC, cust_id))::INT AS place,
       cust_id, squared_error, worst_feature
FROM (
    SELECT row_id, sum(residual ** 2 ORDER BY slot) AS squared_error,
           first(feature ORDER BY abs(residual) DESC, slot) AS worst_feature
    FROM (
        SELECT row_id, feature, slot,
               centred - load_1 * sum(centred * load_1 ORDER BY slot) OVER holder
                       - load_2 * sum(centred * load_2 ORDER BY slot) OVER holder AS residual
        FROM scaled_values JOIN principal_axes USING (feature)
        JOIN (SELECT feature, slot FROM feature_specs) USING (feature)
        WINDOW holder AS (PARTITION BY row_id)
    )
    GROUP BY row_id
) JOIN usable_holders USING (row_id)
QUALIFY place <= 100
