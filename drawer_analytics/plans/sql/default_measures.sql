-- Payout, sales, coupon and tax totals per drawer, zero when missing.
-- shared: drawer_totals
SELECT store, dt, ws, CAST(total AS DECIMAL(19,4)) AS gross_sales, CAST(coupon AS DECIMAL(19,4)) AS coupon, CAST(line_amt AS DECIMAL(19,4)) AS payout,
       CAST(tax1 AS DECIMAL(19,4)) AS tax1, CAST(tax2 AS DECIMAL(19,4)) AS tax2 FROM t
