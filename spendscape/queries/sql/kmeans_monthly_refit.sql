-- uses: snapshot_values final_snapshots preset_points
-- Steps 20 m to 20 m + 19 work on month number m.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT row_id, period_end, dense_rank() OVER (ORDER BY period_end) - 1 AS month_no, pc1, pc2
    FROM final_snapshots JOIN preset_points USING (row_id)
), steps AS (
    SELECT 0 AS step, segment, center_1, center_2 FROM preset_centers WHERE k = 3
    UNION ALL
    SELECT step + 1, segment,
           coalesce(avg(pc1) FILTER (place = 1), center_1),
           coalesce(avg(pc2) FILTER (place = 1), center_2)
    FROM (
        SELECT *, (pc1 - center_1) ** 2 + (pc2 - center_2) ** 2 AS distance,
               row_number() OVER (PARTITION BY row_id ORDER BY distance, segment) AS place
        FROM steps JOIN points ON month_no = step // 20
    )
    GROUP BY step, segment, center_1, center_2
)
SELECT period_end, segment::INT AS segment, center_1, center_2,
       count(*) FILTER (place = 1) AS holders, if(shift < 1e-9, 0, shift) AS moved
FROM (
    SELECT period_end, b.*,
           sqrt((b.center_1 - a.center_1) ** 2 + (b.center_2 - a.center_2) ** 2) AS shift,
           (pc1 - b.center_1) ** 2 + (pc2 - b.center_2) ** 2 AS distance,
           row_number() OVER (PARTITION BY row_id ORDER BY distance, b.segment) AS place
    FROM points
    JOIN steps a ON a.step = 20 * month_no
    JOIN steps b ON b.step = a.step + 20 AND b.segment = a.segment
)
GROUP BY period_end, segment, center_1, center_2, shift
