-- uses: snapshot_values final_snapshots kmeans_labels
-- Each holder's final summaries with their segment and that of the period before.
SELECT *, lag(segment, 1, -1) OVER (PARTITION BY cust_id ORDER BY period_end) AS previous
FROM final_snapshots JOIN kmeans_labels USING (row_id)
