-- uses: holder_values posteriors
SELECT cust_id, a.segment, a.probability,
       b.segment AS runner_up, b.probability AS runner_up_probability
FROM usable_holders JOIN posteriors a USING (row_id) JOIN posteriors b USING (row_id)
WHERE a.place = 1 AND b.place = 2 AND a.probability < 0.8
