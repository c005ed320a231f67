-- uses: segment_periods
SELECT cust_id, min(period_end) AS valid_from,
       lead(valid_from) OVER (PARTITION BY cust_id ORDER BY run) AS valid_to,
       segment, count(*)::INT AS periods, valid_to IS NULL AS is_current
FROM (
    SELECT *, sum((segment <> previous)::INT) OVER (PARTITION BY cust_id ORDER BY period_end) AS run
    FROM segment_periods
)
GROUP BY cust_id, run, segment
