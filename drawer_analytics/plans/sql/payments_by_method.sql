-- Tender total per drawer, cashier and method, delivery copies once.
SELECT store, pay_date AS dt, workstation_id AS ws, emp_num AS emp, method,
       CAST(sum(pay_amt) AS DECIMAL(19,4)) AS pay_amt
FROM (SELECT DISTINCT * FROM inv_pay)
GROUP BY store, pay_date, workstation_id, emp_num, method
