-- Request dates read from dashed or slashed text, shown with slashes.
WITH r AS (SELECT id, CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(dt, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(dt, '%Y/%m/%d')::DATE END AS business_date FROM report_queue)
SELECT id, business_date, strftime(business_date, '%Y/%m/%d') AS dt_shown FROM r
