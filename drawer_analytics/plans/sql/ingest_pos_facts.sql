-- Stored and distinct rows per fact table, store and business date.
WITH raw AS (
  SELECT 'inv_pay' AS fact, store, pay_date AS dt, count(*) AS rows_read FROM inv_pay GROUP BY 1, 2, 3
  UNION ALL SELECT 'invoice', store, date_sent, count(*) FROM invoice GROUP BY 1, 2, 3
  UNION ALL SELECT 'pay_out', store, pay_date, count(*) FROM pay_out GROUP BY 1, 2, 3
  UNION ALL SELECT 'action_log', store, act_date, count(*) FROM action_log GROUP BY 1, 2, 3),
kept AS (
  SELECT 'inv_pay' AS fact, store, pay_date AS dt, count(*) AS rows_kept FROM (SELECT DISTINCT * FROM inv_pay) GROUP BY 1, 2, 3
  UNION ALL SELECT 'invoice', store, date_sent, count(*) FROM (SELECT DISTINCT * FROM invoice) GROUP BY 1, 2, 3
  UNION ALL SELECT 'pay_out', store, pay_date, count(*) FROM (SELECT DISTINCT * FROM pay_out) GROUP BY 1, 2, 3
  UNION ALL SELECT 'action_log', store, act_date, count(*) FROM (SELECT DISTINCT * FROM action_log) GROUP BY 1, 2, 3)
SELECT raw.fact, raw.store, raw.dt, raw.rows_read, kept.rows_kept
FROM raw JOIN kept USING (fact, store, dt)
