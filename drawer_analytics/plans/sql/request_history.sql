-- Latest status, run and completion times and joined log per request.
WITH e AS (SELECT DISTINCT request_id, seq, ts, status, message FROM queue_events)
SELECT request_id AS id, arg_max(status, seq) AS status,
       min(ts) FILTER (WHERE status = 'running') AS run_at,
       min(ts) FILTER (WHERE status = 'completed') AS completed_at,
       string_agg(message, chr(13) || chr(10) ORDER BY seq) AS log,
       count(*) AS events
FROM e GROUP BY request_id
