-- uses: entries
WITH used AS (SELECT * FROM entries WHERE is_purchase OR is_cash)
SELECT cust_id, last_day(last_month) AS period_end,
       sum(if(is_purchase, amount_cents, 0))::BIGINT AS purchases_cents,
       sum(if(is_cash, amount_cents, 0))::BIGINT AS cash_cents,
       count(*) FILTER (is_purchase) AS purchases_trx,
       count(*) FILTER (is_cash) AS cash_advance_trx,
       count(DISTINCT month_start) FILTER (is_purchase) / 6 AS purchases_frequency
FROM used JOIN (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS last_month
    FROM used
) ON date_diff('month', month_start, last_month) BETWEEN 0 AND 5
GROUP BY cust_id, last_month
