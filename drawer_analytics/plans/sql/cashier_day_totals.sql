-- Per store, day and cashier over all workstations used.
WITH rows AS (
  SELECT store, pay_date AS dt, workstation_id AS ws, emp_num AS emp,
         CASE WHEN method = 'Cash' THEN pay_amt END AS cash,
         CASE WHEN method = 'Debit' THEN pay_amt END AS debit,
         CASE WHEN method = 'Credit' THEN pay_amt END AS credit,
         NULL::DECIMAL(19,4) AS line_amt
  FROM (SELECT DISTINCT * FROM inv_pay)
  UNION ALL SELECT store, pay_date, wsid, cashier, NULL, NULL, NULL, line_amt FROM pay_out),
g AS (SELECT store, dt, emp, coalesce(sum(cash), 0) AS cash, coalesce(sum(debit), 0) AS debit,
             coalesce(sum(credit), 0) AS credit, coalesce(sum(line_amt), 0) AS payout,
             count(DISTINCT ws) AS workstations
      FROM rows GROUP BY store, dt, emp)
SELECT store, dt, emp, CAST(cash AS DECIMAL(19,4)) AS cash, CAST(debit AS DECIMAL(19,4)) AS debit,
       CAST(credit AS DECIMAL(19,4)) AS credit, CAST(payout AS DECIMAL(19,4)) AS payout,
       CAST(cash - payout AS DECIMAL(19,4)) AS net_cash,
       CAST(cash - payout + debit + credit AS DECIMAL(19,4)) AS total, workstations
FROM g
