-- uses: entries
SELECT cust_id, month_start, count(*) AS entries,
       sum(if(is_purchase, amount_cents, 0))::BIGINT AS purchases_cents,
       sum(if(is_cash, amount_cents, 0))::BIGINT AS cash_cents,
       sum(if(is_payment, amount_cents, 0))::BIGINT AS payments_cents,
       count(*) FILTER (epoch_us(booked_at) - epoch_us(occurred_at) > 168 * 3600e6) AS late_entries
FROM entries
GROUP BY cust_id, month_start
