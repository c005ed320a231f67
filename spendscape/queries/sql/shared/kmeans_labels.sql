-- uses: nearest_centers
-- Each point's segment under the k-means model in use.
SELECT * EXCLUDE (k) FROM nearest_centers WHERE k = 3
