-- Invoices, tills and retail sales per store, date and hour of the invoice.
WITH inv AS (SELECT *, hour(invoice_time) AS hour FROM invoice),
pay AS (
  SELECT p.store, p.pay_date AS dt, i.hour,
         CASE WHEN p.method = 'Coupon' THEN 0 ELSE p.pay_amt END AS amount
  FROM (SELECT DISTINCT * FROM inv_pay) p LEFT JOIN inv i USING (invoice_no)),
parts AS (
  SELECT store, date_sent AS dt, hour, count(*) AS n, count(DISTINCT ship_dest) AS tills, NULL AS amount
  FROM inv GROUP BY ALL
  UNION ALL SELECT store, dt, hour, 0, 0, sum(amount) FROM pay GROUP BY ALL)
SELECT store, dt, hour, sum(n)::BIGINT AS num_txn, sum(tills)::BIGINT AS tills,
       coalesce(sum(amount), 0)::DECIMAL(19,4) AS retail_sales
FROM parts GROUP BY ALL
