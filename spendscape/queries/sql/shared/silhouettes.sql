-- Each row's silhouette under every model in labelled_points, from sums of powers of coordinates.
SELECT model, own AS segment,
       CASE WHEN b IS NULL THEN NULL
            WHEN a IS NULL OR a = b THEN 0
            ELSE (b - a) / greatest(a, b) END AS silhouette
FROM (
    SELECT model, p.segment AS own,
           max(spread / (n - 1)) FILTER (p.segment = other AND n > 1) AS a,
           min(spread / n) FILTER (p.segment <> other) AS b
    FROM (
        SELECT *, n * (pc1 ** 2 + pc2 ** 2) - 2 * (pc1 * sum_1 + pc2 * sum_2) + squares AS spread
        FROM labelled_points JOIN (
            SELECT model, segment AS other, count(*) AS n, sum(pc1) AS sum_1, sum(pc2) AS sum_2,
                   sum(pc1 ** 2 + pc2 ** 2) AS squares
            FROM labelled_points
            GROUP BY ALL
        ) USING (model)
    ) p
    GROUP BY model, row_id, p.segment
)
