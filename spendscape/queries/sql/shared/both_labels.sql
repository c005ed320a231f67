-- uses: kmeans_labels posteriors
-- Each point's segment under both stored models, side by side.
SELECT row_id, k.pc1, k.pc2, k.segment AS kmeans_segment, g.segment AS gmm_segment, probability
FROM kmeans_labels k JOIN posteriors g USING (row_id)
WHERE place = 1
