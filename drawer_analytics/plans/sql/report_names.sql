-- Output file name of each request.
WITH r AS (SELECT id, store, ws, type, CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(dt, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(dt, '%Y/%m/%d')::DATE END AS day FROM report_queue)
SELECT id,
       store || '_' || strftime(day, '%Y_%m_%d') || '_' || ws ||
       CASE lower(type) WHEN 'receipt' THEN '.txt' WHEN 'report' THEN '.pdf' END AS name
FROM r
