-- Printed drawers that received rows since, with their net sales then and now.
WITH e AS (SELECT request_id AS id, arg_max(status, seq) AS status,
    min(ts) FILTER (status = 'running') AS run_at FROM queue_events GROUP BY request_id),
q AS (SELECT q.id, store, ws, e.run_at, try_cast(replace(dt, '/', '-') AS DATE) AS dt
  FROM report_queue q JOIN e USING (id)
  WHERE type IN ('Receipt', 'Report') AND coalesce(e.status, q.status) = 'completed' AND e.run_at IS NOT NULL
    AND regexp_full_match(dt, '\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}')),
printed AS (SELECT store, dt, ws, id, run_at FROM q WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store, dt, ws ORDER BY run_at DESC, id DESC) = 1),
rows AS (
  SELECT store, pay_date AS dt, workstation_id AS ws, loaded_at,
    CASE WHEN method IS DISTINCT FROM 'Coupon' THEN coalesce(pay_amt, 0) ELSE 0 END - coalesce(payment_discount, 0) AS net
  FROM (SELECT DISTINCT * FROM inv_pay)
  UNION ALL SELECT store, date_sent, ship_dest, loaded_at, -coalesce(tax1, 0) - coalesce(tax2, 0)
  FROM (SELECT DISTINCT * FROM invoice)
  UNION ALL SELECT store, pay_date, wsid, loaded_at, 0 FROM (SELECT DISTINCT * FROM pay_out)
  UNION ALL SELECT store, act_date, ws, loaded_at, 0 FROM (SELECT DISTINCT * FROM action_log))
SELECT p.store, p.dt, p.ws, p.id AS request_id, p.run_at,
  count(*) FILTER (r.loaded_at >= p.run_at) AS new_rows,
  coalesce(sum(r.net) FILTER (r.loaded_at < p.run_at), 0)::DECIMAL(19,4) AS printed_net_sales,
  sum(r.net)::DECIMAL(19,4) AS net_sales
FROM printed p JOIN rows r USING (store, dt, ws)
GROUP BY ALL HAVING count(*) FILTER (r.loaded_at >= p.run_at) > 0
