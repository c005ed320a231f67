-- uses: holder_values nearest_centers posteriors
-- In a cell, c rows share both groups, a share its centre, b its Gaussian, and n is all rows.
SELECT k,
       (together - by_chance) / nullif((by_center + by_gaussian) / 2 - by_chance, 0) AS adjusted_rand,
       information / nullif(entropies / 2, 0) AS normalized_information, purity
FROM (
    SELECT k, sum(c * (c - 1)) AS together,
           sum(c * (a - 1)) AS by_center, sum(c * (b - 1)) AS by_gaussian,
           by_center * by_gaussian / nullif(n * (n - 1), 0) AS by_chance,
           sum(c / n * ln(c * n / (a * b))) AS information,
           -sum(c / n * (ln(a / n) + ln(b / n))) AS entropies,
           sum(c) FILTER (place = 1) / n AS purity
    FROM (
        SELECT k, count(*) AS c,
               sum(c) OVER (PARTITION BY k, x.segment) AS a,
               sum(c) OVER (PARTITION BY k, y.segment) AS b,
               sum(c) OVER (PARTITION BY k) AS n,
               row_number() OVER (PARTITION BY k, x.segment ORDER BY c DESC) AS place
        FROM nearest_centers x JOIN posteriors y USING (row_id)
        WHERE y.place = 1
        GROUP BY k, x.segment, y.segment
    )
    GROUP BY k, n
)
