-- uses: holder_values model_labels
SELECT model, segment, count(*) AS holders, avg(purchases) AS avg_purchases,
       sum(purchases) AS total_purchases,
       total_purchases / (SELECT nullif(sum(purchases), 0) FROM usable_holders) AS purchase_share,
       (rank() OVER (PARTITION BY model ORDER BY avg_purchases DESC))::INT AS spend_rank
FROM usable_holders JOIN model_labels USING (row_id)
GROUP BY model, segment
