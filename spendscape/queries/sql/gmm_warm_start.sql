-- uses: holder_values preset_points
-- Step n holds the mixture after n updates, and the likelihood of the mixture before it.
WITH RECURSIVE steps AS (
    SELECT 0 AS step, *, 0::DOUBLE AS earlier_likelihood FROM preset_gaussians
    UNION ALL
    SELECT step + 1, segment, avg(p),
           if(sum(p) < 1e-9, mean_1, m1), if(sum(p) < 1e-9, mean_2, m2),
           if(sum(p) < 1e-9, var_1, sum(p * (pc1 - m1) ** 2) / sum(p) + 1e-6),
           if(sum(p) < 1e-9, cov_12, sum(p * (pc1 - m1) * (pc2 - m2)) / sum(p)),
           if(sum(p) < 1e-9, var_2, sum(p * (pc2 - m2) ** 2) / sum(p) + 1e-6),
           avg(log_density)
    FROM (
        SELECT *, sum(p * pc1) OVER s / sum(p) OVER s AS m1, sum(p * pc2) OVER s / sum(p) OVER s AS m2
        FROM (
            SELECT *, exp(joint - top) / sum(exp(joint - top)) OVER r AS p,
                   top + ln(sum(exp(joint - top)) OVER r) AS log_density
            FROM (
                SELECT *, pc1 - mean_1 AS u, pc2 - mean_2 AS v,
                       var_1 * var_2 - cov_12 * cov_12 AS det,
                       ln(weight / (2 * pi() * sqrt(det)))
                           - (var_2 * u * u - 2 * cov_12 * u * v + var_1 * v * v) / (2 * det) AS joint,
                       max(joint) OVER (PARTITION BY row_id) AS top
                FROM steps, preset_points
                WHERE step <= 10
            )
            WINDOW r AS (PARTITION BY row_id)
        )
        WINDOW s AS (PARTITION BY segment)
    )
    GROUP BY step, segment, mean_1, mean_2, var_1, cov_12, var_2, m1, m2
)
SELECT a.step AS round_no, a.segment::INT AS segment,
       a.weight, a.mean_1, a.mean_2, a.var_1, a.cov_12, a.var_2,
       b.earlier_likelihood AS log_likelihood
FROM steps a JOIN steps b ON b.step = a.step + 1 AND b.segment = a.segment
WHERE a.step > 0
