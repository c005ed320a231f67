-- uses: preset_points
-- Each point's posterior for every stored Gaussian; place 1 is the likeliest.
SELECT row_id, pc1, pc2, segment, place,
       exp(joint - top) / sum(exp(joint - top)) OVER point AS probability,
       top + ln(sum(exp(joint - top)) OVER point) AS log_density
FROM (
    SELECT *,
           max(joint) OVER (PARTITION BY row_id) AS top,
           row_number() OVER (PARTITION BY row_id ORDER BY joint DESC, segment) AS place
    FROM (
        SELECT row_id, pc1, pc2, segment::INT AS segment,
               pc1 - mean_1 AS u, pc2 - mean_2 AS v, var_1 * var_2 - cov_12 * cov_12 AS det,
               ln(weight / (2 * pi() * sqrt(det)))
                   - (var_2 * u * u - 2 * cov_12 * u * v + var_1 * v * v) / (2 * det) AS joint
        FROM preset_points, preset_gaussians
    )
)
WINDOW point AS (PARTITION BY row_id)
