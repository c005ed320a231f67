-- uses: holder_values kmeans_labels
SELECT segment,
       (row_number() OVER (
           PARTITION BY segment
           ORDER BY sqrt(squared_distance), cust_id, balance, purchases, credit_limit))::INT AS place,
       sqrt(squared_distance) AS distance, cust_id, balance, purchases, credit_limit
FROM usable_holders JOIN kmeans_labels USING (row_id)
QUALIFY place <= 10
