-- Deletes, refunds, voids and discounts per drawer, zero when none.
SELECT store, act_date AS dt, ws,
       count(*) FILTER (WHERE action = '1') AS delete_count,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '1'), 0) AS DECIMAL(19,4)) AS delete_amount,
       count(*) FILTER (WHERE action = '2') AS refund_count,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '2'), 0) AS DECIMAL(19,4)) AS refund_amount,
       count(*) FILTER (WHERE action = '3') AS void_count,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '3'), 0) AS DECIMAL(19,4)) AS void_amount,
       count(*) FILTER (WHERE action = '9') AS discount_count,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '9'), 0) AS DECIMAL(19,4)) AS discount_amount
FROM (SELECT DISTINCT * FROM action_log)
GROUP BY store, act_date, ws
