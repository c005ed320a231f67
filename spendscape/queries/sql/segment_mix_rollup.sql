-- uses: segment_periods
SELECT period_end, grain, coalesce(name, 'unknown') AS unit, segment, count(*) AS holders,
       holders / sum(holders) OVER (PARTITION BY period_end, grain, unit) AS holder_share,
       sum(purchases) AS total_purchases
FROM (
    SELECT period_end, segment, purchases, unnest(['program', 'tier', 'book']) AS grain,
           unnest([program_id::VARCHAR, tier, 'all']) AS name
    FROM segment_periods LEFT JOIN card_programs USING (program_id)
)
GROUP BY period_end, grain, unit, segment
