-- uses: holder_values best_matching
SELECT kmeans_segment, gmm_segment, holders,
       holders / nullif(sum(holders) OVER (PARTITION BY kmeans_segment)
                        + sum(holders) OVER (PARTITION BY gmm_segment) - holders, 0) AS jaccard,
       images[gmm_segment + 1] = kmeans_segment AS matched
FROM segment_overlaps, best_matching
