-- uses: holder_values points_by_k silhouettes
SELECT k, segments_used, cost, silhouette,
       silhouette IS NOT NULL
           AND row_number() OVER (ORDER BY silhouette DESC NULLS LAST, k) = 1 AS by_silhouette,
       row_number() OVER (ORDER BY if(k IN (2, 9), 0, chord - cost) DESC, k) = 1 AS by_elbow
FROM (
    SELECT *, (arg_min(cost, k) OVER () * (9 - k) + arg_max(cost, k) OVER () * (k - 2)) / 7 AS chord
    FROM (
        SELECT k, count(DISTINCT segment)::INT AS segments_used, sum(squared_distance) AS cost
        FROM nearest_centers GROUP BY k
    ) JOIN (SELECT model AS k, avg(silhouette) AS silhouette FROM silhouettes GROUP BY k) USING (k)
)
