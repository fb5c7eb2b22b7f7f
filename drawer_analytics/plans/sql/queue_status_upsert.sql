-- The queue with status, times and log merged in from its events.
WITH h AS (WITH e AS (SELECT DISTINCT request_id, seq, ts, status, message FROM queue_events)
  SELECT request_id AS id, arg_max(status, seq) AS status,
         min(ts) FILTER (WHERE status = 'running') AS run_at,
         min(ts) FILTER (WHERE status = 'completed') AS completed_at,
         string_agg(message, chr(13) || chr(10) ORDER BY seq) AS log,
         count(*) AS events
  FROM e GROUP BY request_id)
SELECT q.id, q.store, q.dt, q.ws, q.type, coalesce(h.status, q.status) AS status, q.submitted_at,
       h.run_at, h.completed_at, h.log
FROM report_queue q LEFT JOIN h ON h.id = q.id
