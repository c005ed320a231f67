-- uses: holder_values feature_scales final_snapshots
WITH cuts AS (
    SELECT DISTINCT feature, x AS cut
    FROM (
        SELECT *, row_number() OVER (PARTITION BY feature ORDER BY x) AS place
        FROM feature_values JOIN feature_scales USING (feature)
    ), range(1, 10) deciles(j)
    WHERE place = ceil(row_count * j / 10)
), bins AS (
    SELECT feature, lag(cut, 1, '-inf') OVER (PARTITION BY feature ORDER BY cut) AS low, cut AS high
    FROM (SELECT * FROM cuts UNION ALL SELECT feature, 'inf'::DOUBLE FROM feature_specs)
), before AS (
    SELECT feature, high, greatest(avg((x > low AND x <= high)::INT), 1e-6) AS p
    FROM feature_values JOIN bins USING (feature)
    GROUP BY feature, high
), after AS (
    SELECT period_end, feature, high, count(*) AS holders, avg(x) AS period_mean,
           greatest(avg((x > low AND x <= high)::INT), 1e-6) AS q
    FROM (
        UNPIVOT final_snapshots
        ON COLUMNS(* EXCLUDE (row_id, snapshot_id, program_id, period_end, issued_at, cust_id))
        INTO NAME feature VALUE x
    ) JOIN bins USING (feature)
    GROUP BY period_end, feature, high
)
SELECT period_end, feature, holders, sum((q - p) * ln(q / p)) AS stability_index,
       any_value((period_mean - mean) / nullif(std_dev, 0)) AS mean_shift
FROM after JOIN before USING (feature, high) JOIN feature_scales USING (feature)
GROUP BY period_end, feature, holders
