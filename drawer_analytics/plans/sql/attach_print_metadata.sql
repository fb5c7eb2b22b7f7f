-- Who printed each requested drawer and when, from its latest request.
WITH r AS (
  SELECT *, CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(dt, '%Y-%m-%d')::DATE
                 WHEN regexp_full_match(dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(dt, '%Y/%m/%d')::DATE END AS day
  FROM report_queue),
k AS (
  SELECT *, row_number() OVER (PARTITION BY store, day, ws ORDER BY submitted_at DESC, id DESC) AS rn
  FROM r WHERE day IS NOT NULL)
SELECT store, day AS dt, ws, id AS request_id, print_by,
       coalesce(print_at, TIMESTAMPTZ '2026-11-30 06:00:00+00') AS print_at
FROM k WHERE rn = 1
