-- Rows per fact and store-day by days between business date and load.
WITH r AS (
  SELECT DISTINCT 'inv_pay' AS fact, pay_id AS row_id, store, pay_date AS dt,
         date_diff('day', pay_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS delay_days FROM inv_pay
  UNION ALL SELECT DISTINCT 'invoice', invoice_no, store, date_sent,
         date_diff('day', date_sent, CAST(timezone('UTC', loaded_at) AS DATE)) FROM invoice
  UNION ALL SELECT DISTINCT 'pay_out', payout_id, store, pay_date,
         date_diff('day', pay_date, CAST(timezone('UTC', loaded_at) AS DATE)) FROM pay_out
  UNION ALL SELECT DISTINCT 'action_log', log_id, store, act_date,
         date_diff('day', act_date, CAST(timezone('UTC', loaded_at) AS DATE)) FROM action_log)
SELECT fact, store, dt, delay_days, count(*) AS rows FROM r GROUP BY fact, store, dt, delay_days
