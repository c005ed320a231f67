-- uses: both_labels
-- The rows in each of the nine pairs of segments.
SELECT i::INT AS kmeans_segment, j::INT AS gmm_segment, count(row_id) AS holders
FROM (SELECT * FROM range(3) a(i), range(3) b(j))
LEFT JOIN both_labels l ON l.kmeans_segment = i AND l.gmm_segment = j
GROUP BY i, j
