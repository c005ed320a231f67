-- uses: holder_values posteriors
SELECT cust_id, pc1, pc2, log_density, segment
FROM usable_holders JOIN posteriors USING (row_id)
WHERE place = 1
QUALIFY rank() OVER (ORDER BY log_density) <= ceil(count(*) OVER () / 100)
