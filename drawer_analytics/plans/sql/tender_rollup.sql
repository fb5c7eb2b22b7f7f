-- Method totals per cashier and for all cashiers of the drawer.
WITH ip AS (SELECT DISTINCT * FROM inv_pay)
SELECT store, pay_date AS dt, workstation_id AS ws, false AS is_total, emp_num AS emp, method,
       CAST(sum(pay_amt) AS DECIMAL(19,4)) AS pay_amt
FROM ip GROUP BY store, pay_date, workstation_id, emp_num, method
UNION ALL
SELECT store, pay_date, workstation_id, true, NULL, method, CAST(sum(pay_amt) AS DECIMAL(19,4))
FROM ip GROUP BY store, pay_date, workstation_id, method
