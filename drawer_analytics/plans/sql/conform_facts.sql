-- The four facts in one shape, copies once.
SELECT DISTINCT * FROM (
  SELECT 'inv_pay' AS fact, pay_id AS row_id, store, pay_date AS dt, workstation_id AS ws, emp_num AS emp FROM inv_pay
  UNION ALL SELECT 'invoice', invoice_no, store, date_sent, ship_dest, emp_num FROM invoice
  UNION ALL SELECT 'pay_out', payout_id, store, pay_date, wsid, cashier FROM pay_out
  UNION ALL SELECT 'action_log', log_id, store, act_date, ws, operator_id FROM action_log)
