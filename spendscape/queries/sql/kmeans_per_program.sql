-- uses: snapshot_values final_snapshots preset_points
-- Step n holds the centres after n moves; the sizes and costs of step 21 describe those of step 20.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT row_id, program_id, pc1, pc2
    FROM final_snapshots JOIN preset_points USING (row_id)
    WHERE program_id IS NOT NULL
), steps AS (
    SELECT 0 AS step, program_id, segment, center_1, center_2,
           0::BIGINT AS members, 0::DOUBLE AS cost
    FROM preset_centers, (SELECT DISTINCT program_id FROM points)
    WHERE k = 3
    UNION ALL
    SELECT step + 1, program_id, segment,
           coalesce(avg(pc1) FILTER (place = 1), center_1),
           coalesce(avg(pc2) FILTER (place = 1), center_2),
           count(*) FILTER (place = 1), sum(if(place = 1, distance, 0))
    FROM (
        SELECT *, (pc1 - center_1) ** 2 + (pc2 - center_2) ** 2 AS distance,
               row_number() OVER (PARTITION BY row_id ORDER BY distance, segment) AS place
        FROM steps JOIN points USING (program_id)
        WHERE step <= 20
    )
    GROUP BY step, program_id, segment, center_1, center_2
)
SELECT program_id, segment::INT AS segment, a.center_1, a.center_2, b.members,
       if(b.cost < 1e-9, 0, b.cost) AS cost
FROM steps a JOIN steps b USING (program_id, segment)
WHERE a.step = 20 AND b.step = 21
