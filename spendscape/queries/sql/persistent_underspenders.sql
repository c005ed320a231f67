-- uses: final_snapshots
-- The flagged rows of one run have the same number of unflagged rows before them.
WITH flags AS (
    SELECT cust_id, period_end,
           credit_limit >= quantile_cont(credit_limit, 0.75) OVER period
               AND purchases <= quantile_cont(purchases, 0.25) OVER period AS flagged
    FROM final_snapshots
    WINDOW period AS (PARTITION BY period_end)
), runs AS (
    SELECT *, sum((NOT flagged)::INT) OVER (PARTITION BY cust_id ORDER BY period_end) AS run
    FROM flags
)
SELECT cust_id, count(*)::INT AS periods, sum(flagged::INT)::INT AS flagged_periods,
       max(run_length)::INT AS longest_run, arg_max(flagged, period_end) AS still_flagged
FROM (SELECT *, sum(flagged::INT) OVER (PARTITION BY cust_id, run) AS run_length FROM runs)
GROUP BY cust_id
HAVING longest_run >= 3
