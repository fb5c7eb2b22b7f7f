-- Print stamp and submit time of each request.
SELECT id,
       strftime(timezone('UTC', print_at), '%Y/%m/%d') || '   at ' || strftime(timezone('UTC', print_at), '%H:%M:%S') AS print_stamp,
       strftime(timezone('UTC', submitted_at), '%H:%M:%S') AS submit_time
FROM report_queue
