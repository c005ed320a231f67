-- uses: holder_values
WITH ranked AS (
    SELECT row_id, feature, slot, x,
           rank() OVER (PARTITION BY feature ORDER BY x)
               + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mean_rank
    FROM feature_values JOIN feature_specs USING (feature)
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       nullif(corr(a.x, b.x), 'NaN') AS pearson,
       nullif(corr(a.mean_rank, b.mean_rank), 'NaN') AS spearman
FROM ranked a JOIN ranked b ON a.row_id = b.row_id AND a.slot < b.slot
GROUP BY ALL
