-- uses: snapshot_values both_labels
SELECT snapshot_id, cust_id, period_end, kmeans_segment, gmm_segment,
       probability AS gmm_probability
FROM usable_snapshots JOIN both_labels USING (row_id)
