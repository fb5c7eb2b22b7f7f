-- Tender lines with a canonical method typed in another case or with blanks.
WITH ip AS (SELECT DISTINCT * FROM inv_pay),
v AS (SELECT store, pay_date AS dt,
             upper(substr(trim(method), 1, 1)) || lower(substr(trim(method), 2)) AS canonical,
             method, pay_amt
      FROM ip)
SELECT store, dt, canonical, count(*) AS lines,
       CAST(coalesce(sum(pay_amt), 0) AS DECIMAL(19,4)) AS pay_amt,
       array_to_string(list_sort(list_distinct(list(method))), '|') AS spellings
FROM v
WHERE canonical IN ('Cash', 'Debit', 'Credit', 'Coupon')
  AND method NOT IN ('Cash', 'Debit', 'Credit', 'Coupon')
GROUP BY store, dt, canonical
