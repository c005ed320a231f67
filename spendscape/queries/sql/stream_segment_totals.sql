-- uses: segment_periods
SELECT period_end, segment, count(*) AS holders, sum(purchases) AS total_purchases,
       avg(balance) AS avg_balance, avg(credit_limit) AS avg_credit_limit
FROM segment_periods
GROUP BY period_end, segment
