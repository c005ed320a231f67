-- uses: entries
SELECT cust_id, period_end,
       round(opening_balance + sum(sum(if(is_payment, 1, -1) * amount_cents))
           OVER (PARTITION BY cust_id ORDER BY period_end) / 100, 2) AS balance,
       count(DISTINCT month_start) / 6 AS balance_frequency,
       sum(if(is_purchase, amount_cents, 0)) / 100 AS purchases,
       coalesce(max(amount_cents) FILTER (kind = 'oneoff'), 0) / 100 AS oneoff_purchases,
       sum(if(kind = 'installment', amount_cents, 0)) / 100 AS installments_purchases,
       sum(if(is_cash, amount_cents, 0)) / 100 AS cash_advance,
       count(DISTINCT month_start) FILTER (is_purchase) / 6 AS purchases_frequency,
       count(DISTINCT month_start) FILTER (kind = 'oneoff') / 6 AS oneoff_purchases_frequency,
       count(DISTINCT month_start) FILTER (kind = 'installment') / 6
           AS purchases_installments_frequency,
       count(DISTINCT month_start) FILTER (is_cash) / 6 AS cash_advance_frequency,
       (count(*) FILTER (is_cash))::INT AS cash_advance_trx,
       (count(*) FILTER (is_purchase))::INT AS purchases_trx,
       credit_limit,
       sum(if(is_payment, amount_cents, 0)) / 100 AS payments,
       min(amount_cents) FILTER (is_payment) / 100 AS minimum_payments,
       coalesce(avg((kind = 'full_payment')::INT) FILTER (is_payment), 0) AS prc_full_payment,
       date_diff('month', opened_on, period_end)::INT AS tenure
FROM (
    SELECT *, last_day(make_date(year(month_start), if(month(month_start) > 6, 12, 6), 1))
                  AS period_end
    FROM entries JOIN card_accounts USING (cust_id)
    WHERE is_purchase OR is_cash OR is_payment
)
GROUP BY cust_id, period_end, opening_balance, credit_limit, opened_on
