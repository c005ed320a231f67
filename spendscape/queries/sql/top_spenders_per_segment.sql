-- uses: holder_values kmeans_labels
SELECT segment, place, cust_id, purchases,
       sum(purchases) OVER (PARTITION BY segment ORDER BY place)
           / nullif(sum(purchases) OVER (PARTITION BY segment), 0) AS cumulative_share
FROM (
    SELECT *, (row_number() OVER (PARTITION BY segment ORDER BY purchases DESC, cust_id))::INT AS place
    FROM usable_holders JOIN kmeans_labels USING (row_id)
)
QUALIFY place <= 100
