-- Tender lines of drawers named by a request.
WITH r AS (SELECT DISTINCT store, CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(dt, '%Y-%m-%d')::DATE
            WHEN regexp_full_match(dt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(dt, '%Y/%m/%d')::DATE END AS day, ws FROM report_queue)
SELECT store, pay_date AS dt, workstation_id AS ws, emp_num AS emp, method, pay_amt, payment_discount
FROM inv_pay p
WHERE EXISTS (SELECT 1 FROM r WHERE r.store = p.store AND r.day = p.pay_date AND r.ws = p.workstation_id)
