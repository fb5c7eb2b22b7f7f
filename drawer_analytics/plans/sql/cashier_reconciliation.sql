-- Net cash after payouts and total with debit and credit, per cashier and for all.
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
  FROM rows GROUP BY store, dt, ws)
SELECT store, dt, ws, is_total, emp,
       CAST(cash AS DECIMAL(19,4)) AS cash, CAST(payout AS DECIMAL(19,4)) AS payout,
       CAST(cash - payout AS DECIMAL(19,4)) AS net_cash,
       CAST(debit AS DECIMAL(19,4)) AS debit, CAST(credit AS DECIMAL(19,4)) AS credit,
       CAST(cash - payout + debit + credit AS DECIMAL(19,4)) AS total
FROM sec
