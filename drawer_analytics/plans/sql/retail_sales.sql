-- All tenders less coupons per drawer.
SELECT store, pay_date AS dt, workstation_id AS ws,
       CAST(coalesce(sum(pay_amt), 0) - coalesce(sum(pay_amt) FILTER (WHERE method = 'Coupon'), 0) AS DECIMAL(19,4)) AS retail_sales
FROM (SELECT DISTINCT * FROM inv_pay)
GROUP BY store, pay_date, workstation_id
