-- uses: holder_values kmeans_labels entries
SELECT coalesce(lowest, -1) AS segment, month_start, sum(purchases)::BIGINT AS entries,
       sum(cents)::BIGINT AS purchases_cents, count(*) AS buyers,
       median(cents::DOUBLE) AS median_cents, max(cents)::BIGINT AS max_cents
FROM (
    SELECT cust_id, month_start, count(*) AS purchases, sum(amount_cents) AS cents
    FROM entries WHERE is_purchase GROUP BY ALL
) LEFT JOIN (
    SELECT cust_id, min(segment) AS lowest
    FROM usable_holders JOIN kmeans_labels USING (row_id) GROUP BY cust_id
) USING (cust_id)
GROUP BY segment, month_start
