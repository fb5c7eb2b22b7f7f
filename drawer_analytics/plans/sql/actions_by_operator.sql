-- Count and amount per drawer, operator and raw action code, with its label.
SELECT store, act_date AS dt, ws, operator_id AS emp, action AS action_code,
       CASE action WHEN '1' THEN 'Delete' WHEN '2' THEN 'Refund' WHEN '3' THEN 'Void'
                   WHEN '9' THEN 'Discount' END AS action,
       count(*) AS affected_items, CAST(sum(affected_amt) AS DECIMAL(19,4)) AS affected_amt
FROM (SELECT DISTINCT * FROM action_log)
GROUP BY store, act_date, ws, operator_id, action
