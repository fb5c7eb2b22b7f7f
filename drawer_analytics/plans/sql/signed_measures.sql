-- Payout and rounding with the standard display sign.
WITH d AS (SELECT store, pay_date AS dt, workstation_id AS ws FROM inv_pay
           UNION SELECT store, pay_date, wsid FROM pay_out),
p AS (SELECT store, pay_date AS dt, workstation_id AS ws, sum(payment_discount) AS discount
      FROM (SELECT DISTINCT * FROM inv_pay) GROUP BY 1, 2, 3),
o AS (SELECT store, pay_date AS dt, wsid AS ws, sum(line_amt) AS line_amt FROM pay_out GROUP BY 1, 2, 3)
SELECT d.store, d.dt, d.ws, CAST(-coalesce(o.line_amt, 0) AS DECIMAL(19,4)) AS payout,
       CAST(-coalesce(p.discount, 0) AS DECIMAL(19,4)) AS rounding
FROM d LEFT JOIN p USING (store, dt, ws) LEFT JOIN o USING (store, dt, ws)
