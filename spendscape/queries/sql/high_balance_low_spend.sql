-- uses: holder_values both_labels
SELECT cust_id, balance, purchases, kmeans_segment, gmm_segment
FROM usable_holders JOIN both_labels USING (row_id)
WHERE balance >= (SELECT quantile_cont(balance, 0.75) FROM usable_holders)
  AND purchases <= (SELECT quantile_cont(purchases, 0.25) FROM usable_holders)
