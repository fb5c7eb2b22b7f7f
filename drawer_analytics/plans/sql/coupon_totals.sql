-- Coupon tenders per drawer; no row without a coupon line.
SELECT store, pay_date AS dt, workstation_id AS ws, CAST(sum(pay_amt) AS DECIMAL(19,4)) AS coupon
FROM (SELECT DISTINCT * FROM inv_pay)
WHERE method = 'Coupon'
GROUP BY store, pay_date, workstation_id
