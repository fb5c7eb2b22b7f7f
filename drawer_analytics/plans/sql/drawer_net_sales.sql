-- Net sales of each drawer that took any payment.
-- shared: drawer_totals
SELECT store, dt, ws, CAST(total - coupon AS DECIMAL(19,4)) AS retail_sales, CAST(-discount AS DECIMAL(19,4)) AS rounding,
       CAST(tax1 AS DECIMAL(19,4)) AS tax1, CAST(tax2 AS DECIMAL(19,4)) AS tax2, CAST(total - coupon - discount - tax1 - tax2 AS DECIMAL(19,4)) AS net_sales
FROM t WHERE has_pay
