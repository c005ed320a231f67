-- uses: segment_overlaps
-- The k-means segments that the mixture's segments 0, 1 and 2 stand for, by trying all six ways.
SELECT [a, b, c] AS images
FROM range(3) x(a), range(3) y(b), range(3) z(c), segment_overlaps
WHERE a <> b AND b <> c AND a <> c AND [a, b, c][gmm_segment + 1] = kmeans_segment
GROUP BY a, b, c
ORDER BY sum(holders) DESC, a, b, c
LIMIT 1
