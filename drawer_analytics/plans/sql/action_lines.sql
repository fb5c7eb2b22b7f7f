-- Eight labelled lines per drawer operator.
WITH m AS (SELECT store, act_date AS dt, ws, operator_id AS emp,
       count(*) FILTER (WHERE action = '1') AS delete_items,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '1'), 0) AS DECIMAL(19,4)) AS delete_amt,
       count(*) FILTER (WHERE action = '2') AS refund_items,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '2'), 0) AS DECIMAL(19,4)) AS refund_amt,
       count(*) FILTER (WHERE action = '3') AS void_items,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '3'), 0) AS DECIMAL(19,4)) AS void_amt,
       count(*) FILTER (WHERE action = '9') AS disc_txns,
       CAST(coalesce(sum(affected_amt) FILTER (WHERE action = '9'), 0) AS DECIMAL(19,4)) AS disc_amt
FROM (SELECT DISTINCT * FROM action_log)
GROUP BY store, act_date, ws, operator_id)
SELECT store, dt, ws, emp, l.pos, l.label, l.kind, l.amount
FROM m CROSS JOIN LATERAL (VALUES
  (1, 'Delete Items', 'count', CAST(delete_items AS DECIMAL(19,4))),
  (2, 'Delete Amt', 'money', delete_amt),
  (3, 'Refund Items', 'count', CAST(refund_items AS DECIMAL(19,4))),
  (4, 'Refund Amt', 'money', refund_amt),
  (5, 'Void Items', 'count', CAST(void_items AS DECIMAL(19,4))),
  (6, 'Void Amt', 'money', void_amt),
  (7, 'Disc Txns', 'count', CAST(disc_txns AS DECIMAL(19,4))),
  (8, 'Disc Amt', 'money', disc_amt)) AS l(pos, label, kind, amount)
