-- uses: segment_periods
SELECT cust_id, snapshot_id, period_end, program_id, segment
FROM segment_periods
QUALIFY period_end = max(period_end) OVER (PARTITION BY cust_id)
