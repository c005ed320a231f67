-- uses: scaled_values
-- The two leading eigenvectors of the scaled covariance. Squared over and over and scaled to a
-- trace of 1, the matrix tends to v v' for its leading eigenvector v; the column with the largest
-- diagonal entry is v with its largest entry positive. Removing v gives the second in the same way.
WITH RECURSIVE covariance AS MATERIALIZED (
    SELECT a.feature AS i, b.feature AS j, covar_samp(a.scaled, b.scaled) AS m
    FROM scaled_values a JOIN scaled_values b USING (row_id)
    GROUP BY ALL
), first_powers AS (
    SELECT 0 AS step, i, j, m FROM covariance
    UNION ALL
    SELECT step + 1, i, j, m / sum(m) FILTER (i = j) OVER ()
    FROM (SELECT a.step, a.i, b.j, sum(a.m * b.m) AS m
          FROM first_powers a JOIN first_powers b ON a.j = b.i WHERE a.step < 20 GROUP BY ALL)
), second_powers AS (
    SELECT 0 AS step, i, j, c.m - sum(c.m * p.m) OVER () * p.m AS m
    FROM covariance c JOIN first_powers p USING (i, j) WHERE p.step = 20
    UNION ALL
    SELECT step + 1, i, j, m / sum(m) FILTER (i = j) OVER ()
    FROM (SELECT a.step, a.i, b.j, sum(a.m * b.m) AS m
          FROM second_powers a JOIN second_powers b ON a.j = b.i WHERE a.step < 20 GROUP BY ALL)
), entries AS (
    SELECT axis, i AS feature, m / sqrt(max(m) FILTER (i = j) OVER w) AS entry
    FROM (SELECT 1 AS axis, * FROM first_powers UNION ALL SELECT 2, * FROM second_powers)
    WHERE step = 20
    WINDOW w AS (PARTITION BY axis)
    QUALIFY j = arg_max(j, m) FILTER (i = j) OVER w
)
SELECT feature, max(entry) FILTER (axis = 1) AS load_1, max(entry) FILTER (axis = 2) AS load_2
FROM entries
GROUP BY feature
