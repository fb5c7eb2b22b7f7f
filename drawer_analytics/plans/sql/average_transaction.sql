-- Retail sales per invoice, to cents.
-- shared: drawer_totals
SELECT store, dt, ws, CASE WHEN num_txn = 0 THEN NULL ELSE CAST(CAST(sign(CAST(round((total - coupon) * 100) AS HUGEINT)) * ((abs(CAST(round((total - coupon) * 100) AS HUGEINT)) * 2 + num_txn) // (2 * num_txn)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(19,4)) END AS avg_txn_amt FROM t
