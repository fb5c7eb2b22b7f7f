-- Each refund with the latest sale of its drawer up to then.
WITH paid AS (SELECT invoice_no FROM (SELECT DISTINCT * FROM inv_pay) GROUP BY invoice_no HAVING sum(pay_amt) > 0),
sales AS (SELECT DISTINCT i.* FROM invoice i JOIN paid USING (invoice_no) WHERE invoice_time IS NOT NULL),
refunds AS (SELECT DISTINCT * FROM action_log WHERE action = '2'),
matched AS (SELECT r.*, s.invoice_no, s.invoice_time, s.emp_num,
    row_number() OVER (PARTITION BY r.log_id ORDER BY s.invoice_time DESC NULLS LAST, s.invoice_no DESC) AS n
  FROM refunds r LEFT JOIN sales s ON s.store = r.store AND s.date_sent = r.act_date
    AND s.ship_dest = r.ws AND s.invoice_time <= r.act_time)
SELECT log_id, store, act_date AS dt, ws, operator_id AS emp, act_time, affected_amt, invoice_no,
  invoice_time AS sold_at, emp_num AS sold_by,
  (epoch_us(act_time) - epoch_us(invoice_time)) / 1e6 AS seconds_since, operator_id = emp_num AS same_emp
FROM matched WHERE n = 1
