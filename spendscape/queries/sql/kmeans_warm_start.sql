-- uses: holder_values preset_points
-- Step n holds the centres after n moves; the sizes and costs of step 21 describe those of step 20.
WITH RECURSIVE steps AS (
    SELECT 0 AS step, k, segment, center_1, center_2, 0::BIGINT AS holders, 0::DOUBLE AS cost
    FROM preset_centers
    UNION ALL
    SELECT step + 1, k, segment,
           coalesce(avg(pc1) FILTER (place = 1), center_1),
           coalesce(avg(pc2) FILTER (place = 1), center_2),
           count(*) FILTER (place = 1), sum(if(place = 1, distance, 0))
    FROM (
        SELECT *, (pc1 - center_1) ** 2 + (pc2 - center_2) ** 2 AS distance,
               row_number() OVER (PARTITION BY row_id, k ORDER BY distance, segment) AS place
        FROM steps, preset_points
        WHERE step <= 20
    )
    GROUP BY step, k, segment, center_1, center_2
)
SELECT k::INT AS k, segment::INT AS segment, a.center_1, a.center_2, b.holders,
       if(b.cost < 1e-9, 0, b.cost) AS cost
FROM steps a JOIN steps b USING (k, segment)
WHERE a.step = 20 AND b.step = 21
