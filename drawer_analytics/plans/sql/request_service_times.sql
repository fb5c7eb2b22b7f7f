-- Requests by status, waiting and run seconds per submission date.
WITH e AS (
  SELECT request_id AS id, max_by(status, seq) AS status,
         min(ts) FILTER (status = 'running') AS run_at,
         min(ts) FILTER (status = 'completed') AS completed_at
  FROM queue_events GROUP BY ALL),
q AS (
  SELECT submitted_at::DATE AS submitted_on, coalesce(e.status, r.status) AS status,
         (epoch_us(run_at) - epoch_us(submitted_at)) / 1e6 AS wait,
         (epoch_us(completed_at) - epoch_us(run_at)) / 1e6 AS run
  FROM report_queue r LEFT JOIN e USING (id))
SELECT submitted_on, count(*) AS requests, count(*) FILTER (status = 'waiting') AS waiting,
       count(*) FILTER (status = 'running') AS running,
       count(*) FILTER (status = 'completed') AS completed,
       quantile_disc(wait, 0.5) AS wait_p50, quantile_disc(wait, 0.95) AS wait_p95,
       quantile_disc(run, 0.5) AS run_p50, quantile_disc(run, 0.95) AS run_p95
FROM q GROUP BY ALL
