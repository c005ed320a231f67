-- uses: holder_values posteriors
SELECT cust_id, shares[1] AS p0, shares[2] AS p1, shares[3] AS p2, segment
FROM usable_holders JOIN (
    SELECT row_id, list(if(probability < 1e-12, 0, probability) ORDER BY segment) AS shares,
           arg_min(segment, place) AS segment
    FROM posteriors
    GROUP BY row_id
) USING (row_id)
