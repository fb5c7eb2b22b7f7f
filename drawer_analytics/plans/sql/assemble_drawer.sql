-- Sales, coupon, invoice and first-employee fragments per drawer, absent ones null.
WITH drawers AS (SELECT store, pay_date AS dt, workstation_id AS ws FROM inv_pay
  UNION SELECT store, date_sent, ship_dest FROM invoice
  UNION SELECT store, pay_date, wsid FROM pay_out
  UNION SELECT store, act_date, ws FROM action_log),
s AS (SELECT store, pay_date AS dt, workstation_id AS ws, sum(pay_amt) AS gross_sales,
             sum(payment_discount) AS payment_discount
      FROM (SELECT DISTINCT * FROM inv_pay) GROUP BY 1, 2, 3),
c AS (SELECT store, pay_date AS dt, workstation_id AS ws, sum(pay_amt) AS coupon
      FROM (SELECT DISTINCT * FROM inv_pay) WHERE method = 'Coupon' GROUP BY 1, 2, 3),
i AS (SELECT store, date_sent AS dt, ship_dest AS ws, count(*) AS num_txn, min(invoice_time) AS first_time,
             sum(tax1) AS tax1, sum(tax2) AS tax2 FROM invoice GROUP BY 1, 2, 3),
fe AS (SELECT i.store, i.dt, i.ws, min(v.emp_num) AS first_emp
       FROM i JOIN invoice v ON v.store = i.store AND v.date_sent = i.dt AND v.ship_dest = i.ws
                            AND v.invoice_time = i.first_time GROUP BY 1, 2, 3)
SELECT d.store, d.dt, d.ws, CAST(s.gross_sales AS DECIMAL(19,4)) AS gross_sales, CAST(s.payment_discount AS DECIMAL(19,4)) AS payment_discount,
       CAST(c.coupon AS DECIMAL(19,4)) AS coupon, i.num_txn, strftime(timezone('UTC', i.first_time), '%H:%M:%S') AS start_time,
       CAST(i.tax1 AS DECIMAL(19,4)) AS tax1, CAST(i.tax2 AS DECIMAL(19,4)) AS tax2, fe.first_emp
FROM drawers d LEFT JOIN s USING (store, dt, ws) LEFT JOIN c USING (store, dt, ws)
LEFT JOIN i USING (store, dt, ws) LEFT JOIN fe USING (store, dt, ws)
