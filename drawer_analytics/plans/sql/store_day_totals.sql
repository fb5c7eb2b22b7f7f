-- Store-day totals over the drawers of the standard summary.
-- shared: drawer_totals
-- shared: summary_rows
, g AS (SELECT store, dt, count(*) AS drawers, sum(num_txn) AS num_txn,
             sum(total_payment) AS total_payment, sum(cash_amount) AS cash_amount,
             sum(debit_amount) AS debit_amount, sum(credit_amount) AS credit_amount, sum(coupon) AS coupon,
             sum(payout) AS payout, sum(rounding) AS rounding, sum(tax1) AS tax1, sum(tax2) AS tax2,
             sum(retail_sales) AS retail_sales, sum(net_sales) AS net_sales, sum(refund_count) AS refund_count,
             sum(refund_amount) AS refund_amount, sum(void_count) AS void_count, sum(void_amount) AS void_amount
      FROM s GROUP BY store, dt)
SELECT store, dt, drawers, CAST(num_txn AS BIGINT) AS num_txn, CAST(total_payment AS DECIMAL(19,4)) AS total_payment,
       CAST(cash_amount AS DECIMAL(19,4)) AS cash_amount, CAST(debit_amount AS DECIMAL(19,4)) AS debit_amount, CAST(credit_amount AS DECIMAL(19,4)) AS credit_amount,
       CAST(coupon AS DECIMAL(19,4)) AS coupon, CAST(payout AS DECIMAL(19,4)) AS payout, CAST(rounding AS DECIMAL(19,4)) AS rounding, CAST(tax1 AS DECIMAL(19,4)) AS tax1,
       CAST(tax2 AS DECIMAL(19,4)) AS tax2, CAST(retail_sales AS DECIMAL(19,4)) AS retail_sales, CAST(net_sales AS DECIMAL(19,4)) AS net_sales,
       CAST(refund_count AS BIGINT) AS refund_count, CAST(refund_amount AS DECIMAL(19,4)) AS refund_amount,
       CAST(void_count AS BIGINT) AS void_count, CAST(void_amount AS DECIMAL(19,4)) AS void_amount,
       CASE WHEN num_txn = 0 THEN NULL ELSE CAST(CAST(sign(CAST(round(retail_sales * 100) AS HUGEINT)) * ((abs(CAST(round(retail_sales * 100) AS HUGEINT)) * 2 + num_txn) // (2 * num_txn)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(19,4)) END AS avg_txn_amt
FROM g
