-- Per store, the five operators who refunded the most money.
WITH r AS (
  SELECT store, operator_id AS emp, count(*) AS refund_count,
         CAST(-coalesce(sum(affected_amt), 0) AS DECIMAL(19,4)) AS refund_total
  FROM (SELECT DISTINCT * FROM action_log)
  WHERE action = '2' AND operator_id IS NOT NULL
  GROUP BY store, operator_id),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY store ORDER BY refund_total DESC, refund_count DESC, emp)
                     AS INTEGER) AS rank FROM r)
SELECT store, rank, emp, refund_count, refund_total FROM k WHERE rank <= 5
