WITH ip AS (SELECT DISTINCT * FROM inv_pay),
al AS (SELECT DISTINCT * FROM action_log),
drawers AS (SELECT store, pay_date AS dt, workstation_id AS ws FROM inv_pay
  UNION SELECT store, date_sent, ship_dest FROM invoice
  UNION SELECT store, pay_date, wsid FROM pay_out
  UNION SELECT store, act_date, ws FROM action_log),
p AS (SELECT store, pay_date AS dt, workstation_id AS ws, sum(pay_amt) AS total,
             sum(pay_amt) FILTER (WHERE method = 'Cash') AS cash,
             sum(pay_amt) FILTER (WHERE method = 'Debit') AS debit,
             sum(pay_amt) FILTER (WHERE method = 'Credit') AS credit,
             sum(pay_amt) FILTER (WHERE method = 'Coupon') AS coupon,
             sum(payment_discount) AS discount
      FROM ip GROUP BY 1, 2, 3),
i AS (SELECT store, date_sent AS dt, ship_dest AS ws, count(*) AS n_inv,
             min(invoice_time) AS first_time, sum(tax1) AS tax1, sum(tax2) AS tax2
      FROM invoice GROUP BY 1, 2, 3),
fe AS (SELECT i.store, i.dt, i.ws, min(v.emp_num) AS first_emp
       FROM i JOIN invoice v ON v.store = i.store AND v.date_sent = i.dt AND v.ship_dest = i.ws
                            AND v.invoice_time = i.first_time
       GROUP BY 1, 2, 3),
o AS (SELECT store, pay_date AS dt, wsid AS ws, sum(line_amt) AS line_amt, sum(pay_total) AS pay_total
      FROM pay_out GROUP BY 1, 2, 3),
a AS (SELECT store, act_date AS dt, ws,
             count(*) FILTER (WHERE action = '1') AS delete_count,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '1'), 0) AS DECIMAL(19,4)) AS delete_amount,
       count(*) FILTER (WHERE action = '2') AS refund_count,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '2'), 0) AS DECIMAL(19,4)) AS refund_amount,
       count(*) FILTER (WHERE action = '3') AS void_count,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '3'), 0) AS DECIMAL(19,4)) AS void_amount,
       count(*) FILTER (WHERE action = '9') AS discount_count,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '9'), 0) AS DECIMAL(19,4)) AS discount_amount
      FROM al GROUP BY 1, 2, 3),
t AS (
  SELECT d.store, d.dt, d.ws,
         coalesce(p.total, 0) AS total, coalesce(p.cash, 0) AS cash, coalesce(p.debit, 0) AS debit,
         coalesce(p.credit, 0) AS credit, coalesce(p.coupon, 0) AS coupon,
         coalesce(p.discount, 0) AS discount, coalesce(i.n_inv, 0) AS num_txn, i.first_time,
         fe.first_emp, coalesce(i.tax1, 0) AS tax1, coalesce(i.tax2, 0) AS tax2,
         coalesce(o.line_amt, 0) AS line_amt, coalesce(o.pay_total, 0) AS pay_total,
         p.store IS NOT NULL AS has_pay,
         coalesce(a.delete_count, 0) AS delete_count, coalesce(a.delete_amount, 0) AS delete_amount,
         coalesce(a.refund_count, 0) AS refund_count, coalesce(a.refund_amount, 0) AS refund_amount,
         coalesce(a.void_count, 0) AS void_count, coalesce(a.void_amount, 0) AS void_amount,
         coalesce(a.discount_count, 0) AS discount_count, coalesce(a.discount_amount, 0) AS discount_amount
  FROM drawers d
  LEFT JOIN p USING (store, dt, ws) LEFT JOIN i USING (store, dt, ws)
  LEFT JOIN fe USING (store, dt, ws) LEFT JOIN o USING (store, dt, ws)
  LEFT JOIN a USING (store, dt, ws))
