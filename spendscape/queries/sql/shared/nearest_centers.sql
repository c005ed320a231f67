-- uses: preset_points
-- Each point's nearest stored centre, for every k.
SELECT row_id, pc1, pc2, k::INT AS k, segment::INT AS segment,
       (pc1 - center_1) ** 2 + (pc2 - center_2) ** 2 AS squared_distance
FROM preset_points, preset_centers
QUALIFY row_number() OVER (PARTITION BY row_id, k ORDER BY squared_distance, segment) = 1
