-- Payments by method of two load batches, both kept.
SELECT 1 AS batch, * FROM (SELECT store, pay_date AS dt, workstation_id AS ws, emp_num AS emp, method,
         CAST(sum(pay_amt) AS DECIMAL(19,4)) AS pay_amt
  FROM (SELECT DISTINCT * FROM inv_pay) WHERE loaded_at < TIMESTAMPTZ '2026-11-30 00:00:00+00' GROUP BY 1, 2, 3, 4, 5)
UNION ALL
SELECT 2 AS batch, * FROM (SELECT store, pay_date AS dt, workstation_id AS ws, emp_num AS emp, method,
         CAST(sum(pay_amt) AS DECIMAL(19,4)) AS pay_amt
  FROM (SELECT DISTINCT * FROM inv_pay) WHERE loaded_at >= TIMESTAMPTZ '2026-11-30 00:00:00+00' GROUP BY 1, 2, 3, 4, 5)
