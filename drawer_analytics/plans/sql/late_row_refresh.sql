-- Store-days with fact rows loaded at or after the last run.
WITH r AS (
  SELECT DISTINCT 'inv_pay' AS f, pay_id AS id, store, pay_date AS dt FROM (SELECT DISTINCT * FROM inv_pay) WHERE loaded_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00'
  UNION ALL SELECT 'invoice', invoice_no, store, date_sent FROM invoice WHERE loaded_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00'
  UNION ALL SELECT 'pay_out', payout_id, store, pay_date FROM pay_out WHERE loaded_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00'
  UNION ALL SELECT 'action_log', log_id, store, act_date FROM (SELECT DISTINCT * FROM action_log) WHERE loaded_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00')
SELECT store, dt, count(*) AS new_rows FROM r GROUP BY store, dt
