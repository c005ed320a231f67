-- uses: holder_values points_by_model silhouettes
SELECT model, segment, count(*) AS holders, avg(silhouette) AS mean_silhouette,
       sum((silhouette < 0)::INT)::BIGINT AS misfits,
       sum(sum(silhouette)) OVER w / sum(count(*)) OVER w AS model_silhouette
FROM silhouettes
GROUP BY model, segment
WINDOW w AS (PARTITION BY model)
