-- Per drawer operator, count and amount of each action type, zero-filled.
SELECT store, act_date AS dt, ws, operator_id AS emp,
       count(*) FILTER (WHERE action = '1') AS delete_items,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '1'), 0) AS DECIMAL(19,4)) AS delete_amt,
       count(*) FILTER (WHERE action = '2') AS refund_items,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '2'), 0) AS DECIMAL(19,4)) AS refund_amt,
       count(*) FILTER (WHERE action = '3') AS void_items,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '3'), 0) AS DECIMAL(19,4)) AS void_amt,
       count(*) FILTER (WHERE action = '9') AS disc_txns,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '9'), 0) AS DECIMAL(19,4)) AS disc_amt
FROM (SELECT DISTINCT * FROM action_log)
GROUP BY store, act_date, ws, operator_id
