-- Cash, debit, credit and all payments per drawer.
SELECT store, pay_date AS dt, workstation_id AS ws,
       CAST(coalesce(sum(pay_amt) FILTER (WHERE method = 'Cash'), 0) AS DECIMAL(19,4)) AS cash_amount,
       CAST(coalesce(sum(pay_amt) FILTER (WHERE method = 'Debit'), 0) AS DECIMAL(19,4)) AS debit_amount,
       CAST(coalesce(sum(pay_amt) FILTER (WHERE method = 'Credit'), 0) AS DECIMAL(19,4)) AS credit_amount,
       CAST(0 AS DECIMAL(19,4)) AS charge_amount,
       CAST(coalesce(sum(pay_amt), 0) AS DECIMAL(19,4)) AS total_payment
FROM (SELECT DISTINCT * FROM inv_pay)
GROUP BY store, pay_date, workstation_id
