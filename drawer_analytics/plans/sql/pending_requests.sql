-- The 100 oldest waiting requests, oldest first.
SELECT row_number() OVER (ORDER BY submitted_at, id) AS pos, id, store, dt, ws, type, submitted_at
FROM report_queue WHERE status = 'waiting'
ORDER BY submitted_at, id LIMIT 100
