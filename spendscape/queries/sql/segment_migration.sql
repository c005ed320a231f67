-- uses: segment_periods
SELECT period_end, previous AS from_segment, segment AS to_segment, count(*) AS holders,
       holders / sum(holders) OVER (PARTITION BY period_end, previous) AS from_share
FROM segment_periods
GROUP BY period_end, previous, segment
