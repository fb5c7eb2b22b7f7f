WITH waiting AS (
  SELECT *, row_number() OVER (ORDER BY submitted_at, id) - 1 AS place
  FROM report_queue WHERE status = 'waiting')
SELECT id, place // 10 + 1 AS claim, place // 10 % 3 + 1 AS worker, place % 10 + 1 AS pos,
       store, dt, ws, type
FROM waiting
