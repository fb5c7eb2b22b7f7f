-- All tenders and the cash rounding per drawer.
SELECT store, pay_date AS dt, workstation_id AS ws,
       CAST(sum(pay_amt) AS DECIMAL(19,4)) AS gross_sales,
       CAST(sum(payment_discount) AS DECIMAL(19,4)) AS payment_discount
FROM (SELECT DISTINCT * FROM inv_pay)
GROUP BY store, pay_date, workstation_id
