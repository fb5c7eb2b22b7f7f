-- Ordered tender lines of every payment section.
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
  SELECT store, pay_date, wsid, cashier, NULL, 1, NULL, NULL, NULL, NULL, NULL, line_amt FROM pay_out),
sec AS (
  SELECT store, dt, ws, false AS is_total, emp, coalesce(sum(cash), 0) AS cash, coalesce(sum(debit), 0) AS debit,
         coalesce(sum(credit), 0) AS credit, coalesce(sum(line_amt), 0) AS payout,
         count(is_pay) > 0 AS has_payments, count(is_pout) > 0 AS has_payout,
         count(is_debit) > 0 AS has_debit, count(is_credit) > 0 AS has_credit
  FROM rows GROUP BY store, dt, ws, emp
  UNION ALL
  SELECT store, dt, ws, true, NULL, coalesce(sum(cash), 0) AS cash, coalesce(sum(debit), 0) AS debit,
         coalesce(sum(credit), 0) AS credit, coalesce(sum(line_amt), 0) AS payout,
         count(is_pay) > 0 AS has_payments, count(is_pout) > 0 AS has_payout,
         count(is_debit) > 0 AS has_debit, count(is_credit) > 0 AS has_credit
  FROM rows GROUP BY store, dt, ws),
lines AS (
  SELECT store, dt, ws, is_total, emp, 1 AS o, 'Sales Cash' AS label, 'money' AS kind, cash AS amount FROM sec WHERE has_payout
  UNION ALL SELECT store, dt, ws, is_total, emp, 2, 'Pay Out', 'money', -payout FROM sec WHERE has_payout
  UNION ALL SELECT store, dt, ws, is_total, emp, 3, '', 'rule', NULL FROM sec WHERE has_payout
  UNION ALL SELECT store, dt, ws, is_total, emp, 4, 'Net Cash', 'money', cash - payout FROM sec WHERE cash - payout <> 0
  UNION ALL SELECT store, dt, ws, is_total, emp, 5, 'Net Debit', 'money', debit FROM sec WHERE has_debit
  UNION ALL SELECT store, dt, ws, is_total, emp, 6, 'Net Credit', 'money', credit FROM sec WHERE has_credit)
SELECT store, dt, ws, is_total, emp,
       CAST(row_number() OVER (PARTITION BY store, dt, ws, is_total, emp ORDER BY o) AS INTEGER) AS pos,
       label, kind, CAST(amount AS DECIMAL(19,4)) AS amount
FROM lines
