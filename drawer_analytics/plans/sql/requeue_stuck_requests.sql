-- Running requests without any event in the last ten minutes.
WITH e AS (SELECT request_id AS id, max(ts) AS seen, arg_max(status, seq) AS status,
    arg_max(message, seq) FILTER (message IS NOT NULL) AS last_message FROM queue_events GROUP BY request_id)
SELECT q.id, q.store, q.dt, q.ws, q.type, coalesce(e.seen, q.submitted_at) AS last_seen, e.last_message
FROM report_queue q LEFT JOIN e USING (id)
WHERE coalesce(e.status, q.status) = 'running'
  AND coalesce(e.seen, q.submitted_at) < TIMESTAMPTZ '2026-11-30 06:00:00+00' - INTERVAL 600 SECOND
