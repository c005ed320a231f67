-- uses: holder_values both_labels
SELECT cust_id, credit_limit, purchases, kmeans_segment, gmm_segment
FROM usable_holders JOIN both_labels USING (row_id)
WHERE credit_limit >= (SELECT quantile_cont(credit_limit, 0.75) FROM usable_holders)
  AND purchases <= (SELECT quantile_cont(purchases, 0.25) FROM usable_holders)
