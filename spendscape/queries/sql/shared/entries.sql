-- Each ledger entry with a holder and an amount, once, with its UTC month.
SELECT DISTINCT *,
       date_trunc('month', make_timestamp(epoch_us(occurred_at)))::DATE AS month_start,
       kind IN ('oneoff', 'installment') AS is_purchase,
       kind IN ('payment', 'full_payment') AS is_payment,
       kind = 'cash' AS is_cash
FROM card_ledger
WHERE cust_id IS NOT NULL AND amount_cents IS NOT NULL
