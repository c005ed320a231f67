-- uses: holder_values best_matching
SELECT aligned, tp, tn, fp, fn,
       round((tp + tn) / nullif(tp + tn + fp + fn, 0), 3) AS accuracy,
       round(p, 3) AS precision_score, round(r, 3) AS recall_score,
       round(2 * p * r / nullif(p + r, 0), 3) AS f1_score
FROM (
    SELECT aligned,
           count(*) FILTER (truth AND guess) AS tp, count(*) FILTER (NOT truth AND NOT guess) AS tn,
           count(*) FILTER (NOT truth AND guess) AS fp, count(*) FILTER (truth AND NOT guess) AS fn,
           tp / nullif(tp + fp, 0) AS p, tp / nullif(tp + fn, 0) AS r
    FROM (
        SELECT aligned, kmeans_segment > 0 AS truth,
               if(aligned, images[gmm_segment + 1], gmm_segment) > 0 AS guess
        FROM both_labels, best_matching, (VALUES (false), (true)) cases(aligned)
    )
    GROUP BY aligned
)
