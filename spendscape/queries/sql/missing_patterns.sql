-- uses: holder_cells
SELECT gaps, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share,
       avg(purchases) AS avg_purchases, avg(credit_limit) AS avg_credit_limit
FROM (
    SELECT coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (is_gap), 'none') AS gaps,
           max(x) FILTER (column_name = 'purchases' AND isfinite(x)) AS purchases,
           max(x) FILTER (column_name = 'credit_limit' AND isfinite(x)) AS credit_limit
    FROM holder_cells
    GROUP BY row_id
)
GROUP BY gaps
