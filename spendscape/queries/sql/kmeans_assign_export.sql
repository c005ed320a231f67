-- uses: holder_values kmeans_labels
SELECT cust_id, pc1, pc2, segment, squared_distance
FROM usable_holders JOIN kmeans_labels USING (row_id)
