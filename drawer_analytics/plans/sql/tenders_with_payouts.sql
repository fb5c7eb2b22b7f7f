-- Each cashier's tenders with that cashier's payout, payout-only cashiers kept.
WITH rows AS (
  SELECT store, pay_date AS dt, workstation_id AS ws, emp_num AS emp, 1 AS is_pay, NULL::INT AS is_pout,
         CASE WHEN method = 'Cash' THEN pay_amt END AS cash,
         CASE WHEN method = 'Debit' THEN pay_amt END AS debit,
         CASE WHEN method = 'Credit' THEN pay_amt END AS credit,
         CASE WHEN method = 'Debit' THEN 1 END AS is_debit,
         CASE WHEN method = 'Credit' THEN 1 END AS is_credit,
         NULL::DECIMAL(19,4) AS line_amt
  FROM (SELECT DISTINCT * FROM inv_pay)
  UNION ALL
  SELECT store, pay_date, wsid, cashier, NULL, 1, NULL, NULL, NULL, NULL, NULL, line_amt FROM pay_out)
SELECT store, dt, ws, emp,
       CAST(coalesce(sum(cash), 0) AS DECIMAL(19,4)) AS cash,
       CAST(coalesce(sum(debit), 0) AS DECIMAL(19,4)) AS debit,
       CAST(coalesce(sum(credit), 0) AS DECIMAL(19,4)) AS credit,
       CAST(coalesce(sum(line_amt), 0) AS DECIMAL(19,4)) AS payout,
       count(is_pay) > 0 AS has_payments, count(is_pout) > 0 AS has_payout
FROM rows GROUP BY store, dt, ws, emp
