-- Gross-profile measures: voucher-total payouts, coupons kept, rounding as stored.
-- shared: drawer_totals
SELECT store, dt, ws, CAST(-pay_total AS DECIMAL(19,4)) AS payout, CAST(total AS DECIMAL(19,4)) AS retail_sales,
       CAST(discount AS DECIMAL(19,4)) AS rounding, CAST(total + discount - tax1 - tax2 AS DECIMAL(19,4)) AS net_sales,
       CASE WHEN num_txn = 0 THEN NULL ELSE CAST(CAST(sign(CAST(round(total * 100) AS HUGEINT)) * ((abs(CAST(round(total * 100) AS HUGEINT)) * 2 + num_txn) // (2 * num_txn)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(19,4)) END AS avg_txn_amt, CAST(cash - pay_total AS DECIMAL(19,4)) AS cash_in_drawer,
       CAST(cash - pay_total + debit + credit AS DECIMAL(19,4)) AS total_in_drawer
FROM t
