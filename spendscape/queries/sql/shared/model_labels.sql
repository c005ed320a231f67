-- uses: both_labels
-- Each point once per stored model.
SELECT row_id, pc1, pc2, 'kmeans' AS model, kmeans_segment AS segment FROM both_labels
UNION ALL
SELECT row_id, pc1, pc2, 'gmm', gmm_segment FROM both_labels
