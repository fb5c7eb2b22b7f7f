-- Entries per store, business date, load date and account that add up to nothing.
WITH lines AS (
  SELECT store, pay_date AS dt, loaded_at, CASE WHEN method IN ('Cash', 'Debit', 'Credit') THEN lower(method)
    ELSE 'other' END AS account, pay_amt AS amount
  FROM (SELECT DISTINCT * FROM inv_pay) WHERE method IS DISTINCT FROM 'Coupon'
  UNION ALL SELECT store, pay_date, loaded_at, 'rounding', -payment_discount FROM (SELECT DISTINCT * FROM inv_pay)
  UNION ALL SELECT store, pay_date, loaded_at, 'cash', -line_amt FROM (SELECT DISTINCT * FROM pay_out)
  UNION ALL SELECT store, pay_date, loaded_at, 'payout', line_amt FROM (SELECT DISTINCT * FROM pay_out)
  UNION ALL SELECT store, date_sent, loaded_at, 'tax1', -tax1 FROM (SELECT DISTINCT * FROM invoice)
  UNION ALL SELECT store, date_sent, loaded_at, 'tax2', -tax2 FROM (SELECT DISTINCT * FROM invoice)),
entries AS (SELECT store, dt, loaded_at::DATE AS posted_on, account, amount FROM lines
  UNION ALL SELECT store, dt, loaded_at::DATE, 'net_sales', -amount FROM lines)
SELECT store, dt, posted_on, account, sum(amount)::DECIMAL(19,4) AS amount
FROM entries GROUP BY ALL HAVING sum(amount) <> 0
