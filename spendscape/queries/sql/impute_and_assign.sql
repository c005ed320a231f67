-- uses: holder_values holder_cells
WITH filled AS (
    SELECT row_id, holder AS cust_id, (count(*) FILTER (is_gap OR isinf(x)))::INT AS filled_count,
           sum(if(isfinite(x), x, middle) / divisor * load_1) AS pc1,
           sum(if(isfinite(x), x, middle) / divisor * load_2) AS pc2
    FROM holder_cells
    JOIN feature_specs ON feature = column_name
    JOIN (SELECT feature, median(x) AS middle FROM feature_values GROUP BY feature) USING (feature)
    WHERE holder IS NOT NULL
    GROUP BY row_id, holder
)
SELECT cust_id, filled_count, pc1, pc2, segment::INT AS segment
FROM filled, preset_centers
WHERE k = 3 AND filled_count > 0
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY (pc1 - center_1) ** 2 + (pc2 - center_2) ** 2, segment) = 1
