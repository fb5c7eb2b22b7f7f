-- Net sales of every drawer seen in any fact.
-- shared: drawer_totals
SELECT store, dt, ws, CAST(total - coupon - discount - tax1 - tax2 AS DECIMAL(19,4)) AS net_sales FROM t
